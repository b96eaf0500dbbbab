"""Record linkage: one payee behind several spellings of name and address.

Only records that share a signature are compared: their names are equal but
for one character, for the order of words, or for words cut to initials, and
they live on the same street of the same place; or they have one name in the
same ZIP area. So few records share a signature, however many live there.

How much each kind of agreement says is learned without labels. Random pairs
of the same ZIP region show how often strangers agree; expectation-maximisation
over the compared pairs then finds how often one payee's records do.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.operators.components import connected_components

SURE = 0.9  # probability from which two records are one payee
EM_STEPS = 200
INITIALS, OTHER = "initials", "other"


def _words(name: Column) -> Column:
    return F.split(name, " ")


def short_name(name: Column) -> Column:
    """Every word but the last cut to its first character: ``ANN MAY LEE`` is ``A M LEE``."""
    words = _words(name)
    initials = F.transform(F.slice(words, 1, F.size(words) - 1), lambda w: F.left(w, F.lit(1)))
    return F.array_join(F.concat(initials, F.slice(words, -1, 1)), " ")


def street(address: Column) -> Column:
    """The address after its first space: street, city, state and ZIP without the house number."""
    return F.substring(address, F.instr(address, " ") + 1, F.length(address))


def zip_area(address: Column) -> Column:
    return F.right(address, F.lit(5))


def signatures(name: Column, address: Column) -> Column:
    """Hashes that two records share if they may be one payee."""
    place = street(address)
    one_less = F.transform(
        F.sequence(F.lit(0), F.length(name)),  # the last leaves the name whole
        lambda i: F.xxhash64(place, F.concat(F.left(name, i), F.substring(name, i + 2, F.length(name)))),
    )
    others = F.array(
        F.xxhash64(place, F.array_join(F.array_sort(_words(name)), "|")),
        F.xxhash64(place, short_name(name), F.lit("short")),
        F.xxhash64(zip_area(address), name, F.lit("name")),
    )
    return F.array_distinct(F.concat(one_less, others))


def name_agreement(a: Column, b: Column) -> Column:
    short_a, short_b = short_name(a), short_name(b)
    return (
        F.when(a == b, "same")
        .when(F.levenshtein(a, b, 1) >= 0, "one character")
        .when(F.array_sort(_words(a)) == F.array_sort(_words(b)), "word order")
        .when((short_a == short_b) & ((a == short_a) | (b == short_b)), INITIALS)
        .otherwise(OTHER)
    )


def address_agreement(a: Column, b: Column) -> Column:
    return (
        F.when(a == b, "same").when(F.levenshtein(a, b, 2) >= 0, "two characters").when(street(a) == street(b), "street").otherwise(OTHER)
    )


def _pattern_counts(pairs: DataFrame) -> dict[tuple[str, str], int]:
    """How many pairs agree in each way: at most twenty rows."""
    names = name_agreement(F.col("name_a"), F.col("name_b")).alias("name")
    counted = pairs.groupBy(names, address_agreement(F.col("address_a"), F.col("address_b")).alias("address")).count()
    return {(r["name"], r["address"]): r["count"] for r in counted.collect()}


def _shares(counts: Mapping[tuple[str, str], float], patterns: set[tuple[str, str]]) -> list[dict[str, float]]:
    """For name and address: the share of each kind of agreement, never zero."""
    out = []
    for i in (0, 1):
        kinds = {p[i] for p in patterns}
        total = sum(counts.values()) + len(kinds)
        out.append({k: (sum(n for p, n in counts.items() if p[i] == k) + 1) / total for k in kinds})
    return out


def match_probabilities(compared: dict[tuple[str, str], int], strangers: dict[tuple[str, str], int]) -> dict[tuple[str, str], float]:
    """For each kind of agreement the probability that the pair is one payee.

    ``strangers`` counts random pairs and stays as it is;
    expectation-maximisation fits the share of true matches among the compared
    pairs and how these agree. Pairs whose names agree in no way, such as
    relatives at one address, are two payees from the start.
    """
    patterns = set(compared) | set(strangers)
    by_chance = _shares(strangers, patterns)
    probability = {p: 0.0 if p[0] == OTHER else 0.9 for p in compared}
    for _ in range(EM_STEPS):
        matched = {p: n * probability[p] for p, n in compared.items()}
        of_matches = _shares(matched, patterns)
        prior = (sum(matched.values()) + 1) / (sum(compared.values()) + 2)
        before = probability
        probability = {}
        for p in compared:
            if p[0] == OTHER:
                probability[p] = 0.0
                continue
            one = prior * math.prod(of_matches[i][p[i]] for i in (0, 1))
            two = (1 - prior) * math.prod(by_chance[i][p[i]] for i in (0, 1))
            probability[p] = one / (one + two)
        if all(abs(probability[p] - before[p]) < 1e-6 for p in compared):
            break
    return probability


def _pairs(records: DataFrame, by: list[str]) -> DataFrame:
    left, right = (records.select(*by, *[F.col(c).alias(f"{c}_{side}") for c in ("id", "name", "address")]) for side in "ab")
    return left.join(right, by).where("id_a < id_b").drop(*by)


def sharing_signatures(records: DataFrame) -> DataFrame:
    """Every pair of records with a signature in common, once.

    A record has more signatures than its name has characters, so only its
    number goes along with each; names and addresses join the pairs found.
    """
    signed = records.select("id", F.explode(signatures(F.col("name"), F.col("address"))).alias("signature"))
    pairs = signed.withColumnRenamed("id", "id_a").join(signed.withColumnRenamed("id", "id_b"), "signature")
    pairs = pairs.where("id_a < id_b").select("id_a", "id_b").distinct()
    for side in "ab":
        pairs = pairs.join(records.select(*[F.col(c).alias(f"{c}_{side}") for c in ("id", "name", "address")]), f"id_{side}")
    return pairs


def strangers(records: DataFrame) -> DataFrame:
    """About as many random pairs as records, each within one ZIP region (first digit), however many records it has."""
    area = F.left(zip_area(F.col("address")), F.lit(1)).alias("area")
    sizes = records.groupBy(area).agg(F.ceil(F.count("*") / 2).alias("slots"))
    slot = F.pmod(F.xxhash64("id"), "slots").alias("slot")
    return _pairs(records.select("*", area).join(sizes, "area").select("id", "name", "address", "area", slot), ["area", "slot"])


def _one_full_name(pairs: DataFrame) -> DataFrame:
    """Link each record with initials to one full name only, the one with the nearest address.

    Otherwise J SMITH would make JOHN and JAMES SMITH of the same house one payee.
    """
    short_first = F.col("name_a") == short_name(F.col("name_a"))
    short, full = F.when(short_first, F.col("id_a")).otherwise(F.col("id_b")), F.when(short_first, F.col("id_b")).otherwise(F.col("id_a"))
    nearest = F.min(F.struct(F.levenshtein("address_a", "address_b").alias("edits"), full.alias("full")))
    return pairs.groupBy(short.alias("a")).agg(nearest["full"].alias("b"))


def link_payees(records: DataFrame, name: str = "payee_name", address: str = "address_text") -> DataFrame:
    """``payee_id`` for every distinct pair of ``name`` and ``address``: equal for records taken as one payee.

    Names and addresses are clean upper-case text, the address ending in its
    ZIP code. Records with a null in either are left out. Links carry on: two
    records that match a third are one payee; initials alone don't connect two
    full names.
    """
    numbered = (
        records.select(F.col(name).alias("name"), F.col(address).alias("address")).dropna().distinct()
        .select(F.monotonically_increasing_id().alias("id"), "name", "address").checkpoint()
    )
    compared = sharing_signatures(numbered).checkpoint()
    probability = match_probabilities(_pattern_counts(compared), _pattern_counts(strangers(numbered)))
    names, addresses = name_agreement(F.col("name_a"), F.col("name_b")), address_agreement(F.col("address_a"), F.col("address_b"))
    sure = F.lit(False)
    for (kind, place), p in probability.items():
        if p >= SURE:
            sure |= (names == kind) & (addresses == place)
    sure_pairs = compared.where(sure).withColumn("kind", names)
    links = sure_pairs.where(F.col("kind") != INITIALS).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    links = links.union(_one_full_name(sure_pairs.where(F.col("kind") == INITIALS)))
    groups = connected_components(links).select(F.col("node").alias("id"), "component")
    return numbered.join(groups, "id", "left").select(
        F.col("name").alias(name), F.col("address").alias(address), F.coalesce("component", "id").alias("payee_id")
    )
