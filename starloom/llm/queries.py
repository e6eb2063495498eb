"""Queries that run each operator with production settings on the tables in a directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`benchmark` (item_id, text) and `pages` (page_id, url, html). When an operator returns full texts,
its query reports their digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    credentials,
    decontamination,
    lempel_ziv,
    main_text,
    mixing,
    near_duplicates,
    quality,
    suffix_sort,
)
from starloom.llm.corpus import KEY, keyed, read_table
from starloom.operators.joins import lookup

# Sample 80% of the corpus token count, with half from the web and English downsampled.
RECIPE = mixing.Recipe(
    domains={
        f"src{source_id}": domain
        for domain, source_ids in {
            "web": range(10),
            "forums": range(10, 15),
            "news": range(15, 18),
            "books": range(18, 20),
        }.items()
        for source_id in source_ids
    },
    domain_weights={"web": 10, "forums": 3, "news": 3, "books": 4},
    language_weights={"en": 5, "de": 2, "fr": 2, "es": 2},
    share=0.8,
    max_epochs=2,
)


def earlier_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-document removals of 50-word passages also found in a document with a lower id."""
    deduplicated = lempel_ziv.deduplicate_passages(
        read_table(spark, sf_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def repeated_byte_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-document removals of 400-byte substrings that are duplicated in the corpus."""
    return suffix_sort.remove_repeated_bytes(
        read_table(spark, sf_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative."""
    clusters = near_duplicates.duplicate_classes(read_table(spark, sf_dir, "documents"))
    return clusters.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and highest-overlap item."""
    docs = read_table(spark, sf_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    best_match = F.expr("min(struct(-overlap, item_id, overlap)) AS closest")
    leaks_by_doc = leaks.groupBy(*KEY).agg(F.count("*").alias("n_items"), best_match)
    return lookup(keyed(docs), leaks_by_doc, KEY, match_nulls=True).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "closest.item_id",
        "zeroifnull(closest.overlap) AS overlap",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics, its quality probability and whether it is kept."""
    docs = read_table(spark, sf_dir, "documents")
    return quality.score_documents(
        docs, quality.train(docs, read_table(spark, sf_dir, "labels"))
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    articles = main_text.extract_articles(read_table(spark, sf_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch in the mixture defined by `RECIPE`."""
    return mixing.choose_mixture(read_table(spark, sf_dir, "documents"), RECIPE).drop(
        "version"
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets as kind:start:end, with counts by base kind and by verdict.

    For base kinds the span covers the full match, so an assignment's span includes the name.
    """

    def format_spans(spans_sql: str) -> Column:
        formatted_sql = (
            f"transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end))"
        )
        return F.expr(f"concat_ws(',', {formatted_sql})")

    def count_secrets(condition: str) -> Column:
        return F.expr(
            f"bigint(zeroifnull(array_size(filter(found, s -> {condition}))))"
        )

    docs = read_table(spark, sf_dir, "documents")
    start = F.expr("if(base, match_start, start) AS start")
    span = F.struct(start, "precedence", "end", "kind", "base", "verdict")
    secrets = credentials.find_secrets(docs).groupBy(*KEY)
    spans_by_doc = secrets.agg(F.sort_array(F.collect_list(span)).alias("found"))
    base_kinds = [kind.name for kind in credentials.SECRET_TYPES if kind.base]
    return lookup(keyed(docs), spans_by_doc, KEY, match_nulls=True).select(
        "doc_id",
        *(
            count_secrets(f"s.kind = '{kind}'").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans("filter(found, s -> s.base)"), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
        *(
            count_secrets(f"s.verdict = '{verdict}'").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )
