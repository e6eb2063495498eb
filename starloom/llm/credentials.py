"""Detect secrets and distinguish live credentials from examples by their spread in the corpus.

A key copied from a tutorial appears in many owners' repositories, whereas a leaked key appears only
in its owner's. Each candidate is therefore hashed, and distinct repositories and owners are counted
per hash across the corpus. Uses only built-in Spark functions and stores only hashes of secrets.
"""

from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import KEY, keyed, text_or_empty, stored_result, join_results
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize

MASK = "[SECRET]"


@dataclass(frozen=True)
class SecretType:
    """A detection rule. The only capture group in `pattern` is the secret and must end the match.

    `base` types are always reported. The others are heuristics, reported only if classified live.
    """

    name: str
    pattern: str
    shortest: int
    base: bool = False


SECRET_TYPES = (
    SecretType(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        base=True,
    ),
    SecretType("access", r"(AKIA[A-Z0-9]+)", 18, base=True),
    SecretType("hex", r"([0-9a-f]{16,})", 16, base=True),
    SecretType(
        "private_key", r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\r\n]*[A-Za-z0-9+/=])", 32
    ),
    SecretType("url_password", r"://[^\s/:@]*+:([^\s/@]++)(?=@)", 8),
    SecretType("opaque", r"([A-Za-z0-9+_-]{24,}+={0,2})", 24),
)

# Keywords that indicate a placeholder value.
_PLACEHOLDERS = "(?i)example|sample|dummy|placeholder|change_?me|your[_-]|password|xxxx"
_FEWEST_CHARACTERS = 6


@stored_result
def find_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Return one row per secret: `KEY`, kind, offsets, fingerprint, repositories, owners, verdict.

    `start` and `end` are zero-based code point offsets; `byte_start` and `byte_end` are UTF-8 byte
    offsets. Ends are exclusive. `match_start` is the start of the full match, such as the name in
    an assignment. Matches of one kind are leftmost and non-overlapping. `repository` and `owner`
    name the document's provenance columns; null counts as a regular value. The verdict is

    - `example` if the value meets both the `example_owners` and `example_repositories` thresholds,
    - otherwise `placeholder` if it contains a placeholder keyword or too few distinct characters,
    - otherwise `live`.

    Heuristic matches covered by another match are dropped. Null and empty texts have no secrets,
    and secrets from duplicate rows are reported once.
    """
    matches = materialize(_matches(docs, repository, owner))
    sources = (
        matches.filter("eligible")
        .select("fingerprint", "owner", "repository")
        .distinct()
    )
    by_owner = sources.groupBy("fingerprint", "owner").count()
    source_counts = by_owner.groupBy("fingerprint").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )
    is_example = (F.col("owners") >= example_owners) & (
        F.col("repositories") >= example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("plausible"), "live")
        .otherwise("placeholder")
    )
    classified = lookup(
        _locate_matches(matches), source_counts, ["fingerprint"]
    ).withColumn("verdict", verdict)
    findings = classified.filter("base OR (verdict = 'live' AND NOT covered)")
    offset_cols = ["start", "end", "byte_start", "byte_end", "match_start"]
    verdict_cols = ["fingerprint", "repositories", "owners", "verdict"]
    return findings.select(
        *KEY, "kind", "precedence", "base", *offset_cols, *verdict_cols
    ).distinct()


def redact(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """Replace the given `find_secrets` matches with `MASK`, preserving all rows and columns.

    Overlapping or adjacent secrets share one mask. Other texts, including nulls, are unchanged.
    """
    doc_window = Window.partitionBy(*KEY).orderBy("byte_start", "byte_end")
    prev_max_end = F.max("byte_end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = "if(reached >= byte_start, NULL, struct(zeroifnull(reached) AS start, byte_start AS end))"
    gaps = (
        secrets.withColumn("reached", prev_max_end)
        .groupBy(*KEY)
        .agg(
            F.expr(f"sort_array(collect_list({gap})) AS gaps"),
            F.max("byte_end").alias("rest"),
        )
    )

    def mask_secrets(data: Column) -> Column:
        segments = F.transform(
            "gaps", lambda gap: F.substr(data, gap.start + 1, gap.end - gap.start)
        )
        segments = F.array_append(segments, F.substr(data, F.col("rest") + 1))
        return F.array_join(segments.cast("array<string>"), MASK)

    # Wrap the text in an array so it is cast to binary once rather than once per gap.
    redacted = F.transform(F.array(F.col("doc.text").cast("binary")), mask_secrets)[0]
    text = F.when(F.col("gaps").isNotNull(), redacted).otherwise(F.col("doc.text"))
    columns = (text if name == "text" else F.col("doc")[name] for name in docs.columns)
    return join_results(docs, gaps).select(*columns).toDF(*docs.columns)


def _matches(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Return each match's hash and its offset from the end of the previous match of its kind."""
    texts = keyed(
        docs,
        F.monotonically_increasing_id().alias("row"),
        F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"),
        text_or_empty("text").alias("text"),
    )
    by_kind = F.array(
        *(
            _split_after_matches(precedence, kind)
            for precedence, kind in enumerate(SECRET_TYPES)
        )
    )
    matches = texts.select("*", F.inline(by_kind)).drop("text")
    matches = matches.select("*", F.posexplode("found").alias("nth", "match"))
    segment = F.col("match.stretch")
    value = F.col("match.value")
    has_mixed_chars = value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
    eligible = (F.length(value) >= F.col("shortest")) & (
        (F.col("kind") != "opaque") | has_mixed_chars
    )
    alphabet = ascii_letters + digits
    n_unused = F.length(F.call_function("translate", F.lit(alphabet), value, F.lit("")))
    plausible = (len(alphabet) - n_unused >= _FEWEST_CHARACTERS) & ~value.rlike(
        _PLACEHOLDERS
    )
    derived_cols = {
        "step": F.length(segment),
        "byte_step": F.octet_length(segment),
        "match_size": F.length("match.whole"),
        "size": F.length(value),
        "byte_size": F.octet_length(value),
        "fingerprint": F.sha2(value, 256),
        "eligible": eligible,
        "plausible": plausible,
    }
    return matches.withColumns(derived_cols).drop("found", "match")


def _split_after_matches(precedence: int, kind: SecretType) -> Column:
    """Split the text after each match of `kind`, so cumulative segment lengths give offsets."""
    segment_pattern = F.lit(rf"(?s)\G.*?({kind.pattern})")
    groups = F.arrays_zip(
        *(F.regexp_extract_all("text", segment_pattern, group) for group in range(3))
    )
    matches = groups.cast(
        "array<struct<stretch: string, whole: string, value: string>>"
    )
    return F.struct(
        F.lit(kind.name).alias("kind"),
        F.lit(precedence).alias("precedence"),
        F.lit(kind.base).alias("base"),
        F.lit(kind.shortest).alias("shortest"),
        F.when(F.col("text").rlike(kind.pattern), matches).alias("found"),
    )


def _locate_matches(matches: DataFrame) -> DataFrame:
    """Return eligible matches with their offsets. Each window partition is within one document."""
    kind_window = Window.partitionBy("row", "kind").orderBy("nth")
    ends = {
        "end": F.sum("step").over(kind_window),
        "byte_end": F.sum("byte_step").over(kind_window),
    }
    starts = {
        "start": F.expr("end - size"),
        "byte_start": F.expr("byte_end - byte_size"),
        "match_start": F.expr("end - match_size"),
    }
    with_offsets = (
        matches.repartition("row")
        .withColumns(ends)
        .withColumns(starts)
        .filter("eligible")
    )
    doc_window = Window.partitionBy("row").orderBy("start", "precedence")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return with_offsets.withColumn(
        "covered", F.zeroifnull(prev_max_end) >= F.col("end")
    )
