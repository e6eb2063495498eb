"""Identity resolution: find the retail and shop accounts that belong to the same person.

An account is identified by its source and id, e.g. retail:C7 or shop:7.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import comparable, normalize_email, normalize_phone
from starloom.operators.components import connected_components, star_edges
from starloom.operators.joins import semi_join, anti_join, lookup
from starloom.operators.reshape import union_by_name
from starloom.operators.sieve import split_duplicate_candidates
from starloom.operators.sizes import estimate_task_count
from starloom.sources.scratch import materialize, materialize_counted

# Shorter numbers that differ by one digit are too likely to belong to different people.
_MIN_PHONE_DIGITS = 7
_KEYS_PER_TASK = 500_000


def union_accounts(customers: DataFrame, users: DataFrame) -> DataFrame:
    """Union both sources into one schema, dropping null ids and normalizing emails and phones."""
    retail = customers.selectExpr(
        "'retail:' || customerid AS account",
        "email",
        "phone",
        "firstname",
        "lastname",
        "address",
        "city",
    )
    shop = users.selectExpr(
        "'shop:' || string(id) AS account",
        "email",
        "phone",
        "name.*",
        "string(address.number) || ' ' || address.street AS address",
        "address.city",
    )
    accounts = retail.unionByName(shop).filter("account IS NOT NULL")
    return accounts.withColumns(
        {"email": normalize_email("email"), "phone": normalize_phone("phone")}
    )


def cluster_by_contact(accounts: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared email or phone."""
    edges = star_edges(_extract_contacts(accounts), "account", ["kind", "contact"])
    nodes = accounts.select("account").distinct()
    clusters = connected_components(nodes, edges.select("account", "hub"))
    return clusters.toDF("account", "cluster_id", "cluster_size")


def find_fuzzy_matches(accounts: DataFrame) -> DataFrame:
    """Return accounts that fuzzy-match a `matched_account` without sharing an email or phone.

    Case, accents, spacing and punctuation are ignored. `matched_on` lists the rules that matched:

    - name_and_street: same house number and street, and names at most one typo apart;
    - first_name_and_address: same first name, house number, street and city (e.g. a name change);
    - first_name_and_phone: same first name and phones one digit apart, regardless of address;
    - name_and_mailbox: same name and email local part (e.g. an address change).

    Each rule is an equality on derived match keys, which avoids pairwise comparison. An account is
    matched to the lowest account id with the same key, and `person_id` is the lowest account id in
    its connected component.
    """
    accounts = materialize(_normalize_match_fields(accounts).distinct())
    match_keys = _prune_singleton_keys(_build_match_keys(accounts))
    edges = star_edges(match_keys, "account", ["rule", "key"]).groupBy("account", "hub")
    matched_rules = F.array_join(F.array_sort(F.collect_set("rule")), ",").alias(
        "matched_on"
    )
    edges = materialize(edges.agg(matched_rules))
    nodes = edges.selectExpr("explode(array(account, hub)) AS account").distinct()
    components = connected_components(nodes, edges.select("account", "hub"))

    contacts = _extract_contacts(accounts).distinct()
    exact_matches = semi_join(
        lookup(edges, contacts, ["account"], how="inner"),
        contacts.withColumnRenamed("account", "hub"),
        ["hub", "kind", "contact"],
    )
    fuzzy_matches = lookup(
        anti_join(edges, exact_matches, ["account", "hub"]), components, ["account"]
    )
    return fuzzy_matches.selectExpr(
        "account", "hub AS matched_account", "matched_on", "component AS person_id"
    )


def _extract_contacts(accounts: DataFrame) -> DataFrame:
    contacts = accounts.unpivot("account", ["email", "phone"], "kind", "contact")
    return contacts.filter("contact IS NOT NULL")


def _normalize_match_fields(accounts: DataFrame) -> DataFrame:
    house_and_street = F.regexp_extract("address", r"\d+\p{L}? +[^,\\\r\n]+", 0)
    return accounts.select(
        "account",
        "email",
        "phone",
        comparable("firstname").alias("first"),
        comparable(F.concat("firstname", "lastname")).alias("name"),
        comparable(house_and_street).alias("street"),
        comparable("city").alias("city"),
        comparable(F.substring_index("email", "@", 1)).alias("mailbox"),
    )


def _build_match_keys(accounts: DataFrame) -> DataFrame:
    """Return (`account`, `rule`, `key`) rows, omitting keys with a null input field."""
    # Names one typo apart are equal after deleting a character from one or both.
    name_variants = _filter_multi_value_groups(accounts, ["street"], "name").withColumn(
        "name", _explode_char_substitutions("name", by="")
    )
    # Phones one digit apart share one half, and are equal once that digit is masked.
    halves_sql = "array(left(phone, length(phone) DIV 2), substring(phone, length(phone) DIV 2 + 1))"
    phones = accounts.filter(F.length("phone") >= _MIN_PHONE_DIGITS)
    phones = phones.withColumn("half", F.explode(F.expr(halves_sql)))
    phones = _filter_multi_value_groups(phones, ["first", "half"], "phone").withColumn(
        "phone", _explode_char_substitutions("phone", by="?")
    )
    rules = (
        (
            "name_and_street",
            union_by_name([accounts, name_variants]),
            "name || '|' || street",
        ),
        ("first_name_and_address", accounts, "first || '|' || street || '|' || city"),
        ("first_name_and_phone", phones, "first || '|' || phone"),
        ("name_and_mailbox", accounts, "name || '|' || mailbox"),
    )
    match_keys = union_by_name(
        df.selectExpr("account", f"'{rule}' AS rule", f"{key_sql} AS key")
        for rule, df, key_sql in rules
    )
    return match_keys.dropna()


def _prune_singleton_keys(match_keys: DataFrame) -> DataFrame:
    """Prune keys that occur once and so cannot match, then repartition the rest evenly.

    Name variants compress so well that partitioning by file size would leave a task with millions
    of rows to sort.
    """
    match_keys, num_keys = materialize_counted(match_keys)
    tasks = estimate_task_count(match_keys, num_keys, _KEYS_PER_TASK)
    duplicate_candidates, _ = split_duplicate_candidates(
        match_keys, ["rule", "key"], tasks
    )
    return duplicate_candidates.repartition(tasks, "account", "key")


def _filter_multi_value_groups(
    df: DataFrame, group_keys: list[str], column: str
) -> DataFrame:
    """Keep rows in groups with multiple distinct `column` values; only they can be near matches."""
    values_differ = F.expr(
        f"min(xxhash64({column})) != max(xxhash64({column})) AS differ"
    )
    return semi_join(
        df, df.groupBy(*group_keys).agg(values_differ).filter("differ"), group_keys
    )


def _explode_char_substitutions(column: str, by: str) -> Column:
    """Explode `column` into one row per character, with that character replaced with `by`."""
    positions_sql = f"sequence(1, length({column}))"
    return F.expr(
        f"explode(transform({positions_sql}, place -> overlay({column}, '{by}', place, 1)))"
    )
