"""Payee classification by ordered keyword rules and manual overrides.

Each keyword family is one regular expression over the clean upper-case
payee name, evaluated in the JVM by ``rlike``. A payee's detailed type is the
first rule that fires; the broad type follows from the detail. A manual
override table, matched exactly on the clean upper-case name, replaces both
labels. Classification is a pure projection plus one join with the override
table, so it never shuffles the payments when the override table is small.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.text import clean_text, match_name
from furrow.operators.checks import require_columns
from furrow.operators.joins import broadcast_if_small


def _words(*keywords: str) -> str:
    """A case-insensitive pattern matching any keyword as whole words."""
    return rf"(?iU)\b(?:{'|'.join(keywords)})\b"


# Keyword families, matched as whole words on the clean upper-case name.
FAMILY_PATTERNS: dict[str, str] = {
    "government": _words("FARM SERVICE AGENCY", "USDA", "COMMODITY CREDIT", "CCC", "FSA"),
    "bank": _words("BANK", "NATIONAL ASSOCIATION"),
    "credit": _words("CREDIT UNION", "FARM CREDIT", "PRODUCTION CREDIT", "ACA", "PCA", "FCS"),
    "finance": _words("FINANCE"),
    "trust": _words("TRUST"),
    "farm": _words("FARM", "FARMS", "RANCH", "DAIRY", "CATTLE", "ANGUS", "LIVESTOCK", "FEEDERS"),
    "suffix": _words("LLC", "INC", "LTD", "LP", "LLP", "CORP", "CORPORATION", "COMPANY"),
    "organization": _words(
        "CHURCH", "BAPTIST", "MINISTRY", "MINISTRIES", "SCHOOL", "COUNTY", "CITY OF", "COOPERATIVE",
        "ASSOCIATION", "UNIVERSITY", "COLLEGE", "FOUNDATION", "DISTRICT", "HOSPITAL",
    ),
    # The whole name is a letter followed by three or more letters, '&', '.' or '-'.
    "compact": r"^[A-Z][A-Z&.-]{3,}$",
}

# Every word of the keywords above.
KEYWORDS = tuple(sorted({w for p in FAMILY_PATTERNS.values() for w in re.findall(r"\b[A-Z]{2,}\b", p.replace(r"\b", " "))}))

# Families counted by rule_overlap_count; bank, credit and finance count once together.
OVERLAP_GROUPS: list[tuple[str, ...]] = [
    ("government",),
    ("bank", "credit", "finance"),
    ("trust",),
    ("farm",),
    ("suffix",),
    ("organization",),
    ("compact",),
]

# Ordered rules: (detail label, condition over the flags). The first hit wins.
DETAIL_RULES: list[tuple[str, tuple[str, ...]]] = [
    ("missing_payee_name", ("missing_name",)),
    ("government_fsa_usda", ("government",)),
    ("financial_bank", ("bank",)),
    ("financial_credit", ("credit",)),
    ("financial_finance_company", ("finance",)),
    ("person_trust", ("trust",)),
    ("farm_ranch_entity", ("farm", "suffix")),
    ("farm_ranch_keyword", ("farm",)),
    ("other_business_entity", ("suffix",)),
    ("other_organization", ("organization",)),
    ("other_compact_org_name", ("compact",)),
]
RESIDUAL_DETAIL = "residual_person"

# Broad payee type of each detailed type.
DETAIL_TO_TYPE: dict[str, str] = {
    "missing_payee_name": "other",
    "government_fsa_usda": "government",
    "financial_bank": "financial_institution",
    "financial_credit": "financial_institution",
    "financial_finance_company": "financial_institution",
    "person_trust": "person_trust",
    "farm_ranch_entity": "farm_ranch",
    "farm_ranch_keyword": "farm_ranch",
    "other_business_entity": "other",
    "other_organization": "other",
    "other_compact_org_name": "other",
    "residual_person": "person",
}

# First-draft classifier: substrings, not words, first hit wins.
SUBSTRING_RULES: list[tuple[str, tuple[str, ...]]] = [
    ("government", ("FARM SERVICE AGENCY", "USDA", "FSA", "FARM CREDIT", "COMMODITY CREDIT", "CCC")),
    ("bank_fi", ("FINANCE", "CREDIT UNION", "BANK")),
    ("farm_holding_company", ("FARMS", "DAIRY", "LLC")),
]
SUBSTRING_DEFAULT = "other"


@dataclass(frozen=True)
class RuleSet:
    """Keyword families, their precedence and the detail-to-type map."""

    patterns: dict[str, str] = field(default_factory=lambda: dict(FAMILY_PATTERNS))
    overlap_groups: list[tuple[str, ...]] = field(default_factory=lambda: list(OVERLAP_GROUPS))
    detail_rules: list[tuple[str, tuple[str, ...]]] = field(default_factory=lambda: list(DETAIL_RULES))
    residual_detail: str = RESIDUAL_DETAIL
    detail_to_type: dict[str, str] = field(default_factory=lambda: dict(DETAIL_TO_TYPE))


DEFAULT_RULES = RuleSet()


def flag_col(family: str) -> str:
    return f"flag_{family}"


def _keywords(pattern: str) -> str | None:
    """The keywords of a pattern made by :func:`_words`, else None."""
    found = re.fullmatch(r"\(\?iU\)\\b\(\?:([\w |]+)\)\\b", pattern)
    return found and found[1]


def rule_flags(df: DataFrame, name_col: str = "formatted_payee_name", rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Add ``payee_name_clean``, one non-null flag per family and ``rule_overlap_count``.

    A null name is matched as empty text, so only ``flag_missing_name`` fires.
    Most names are people's and hold no keyword at all, which one search for
    all of them tells; only the others are searched family by family.
    """
    require_columns(df, [name_col], "payee rows")
    named = df.withColumn("payee_name_clean", match_name(name_col))
    text = F.coalesce(F.col("payee_name_clean"), F.lit(""))
    keywords = {f: k for f, p in rules.patterns.items() if (k := _keywords(p))}
    named = named.withColumn("_has_keyword", text.rlike(_words(*keywords.values())) if keywords else F.lit(False))
    flags: dict[str, Column] = {
        flag_col(f): F.col("_has_keyword") & text.rlike(p) if f in keywords else text.rlike(p) for f, p in rules.patterns.items()
    }
    flags[flag_col("missing_name")] = F.col("payee_name_clean").isNull()
    flagged = named.withColumns(flags).drop("_has_keyword")
    overlap = None
    for group in rules.overlap_groups:
        hit = F.lit(False)
        for fam in group:
            hit = hit | F.col(flag_col(fam))
        term = hit.cast("int")
        overlap = term if overlap is None else overlap + term
    return flagged.withColumn("rule_overlap_count", overlap if overlap is not None else F.lit(0))


def classify_detail(df: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Add ``payee_type_detail`` (first rule that fires) and ``payee_type``."""
    detail: Column | None = None
    for label, needed in rules.detail_rules:
        cond = F.lit(True)
        for fam in needed:
            cond = cond & F.col(flag_col(fam))
        detail = F.when(cond, label) if detail is None else detail.when(cond, label)
    detail = F.lit(rules.residual_detail) if detail is None else detail.otherwise(rules.residual_detail)
    type_map = F.create_map(*[F.lit(x) for kv in rules.detail_to_type.items() for x in kv])
    return df.withColumn("payee_type_detail", detail).withColumn(
        "payee_type", F.try_element_at(type_map, F.col("payee_type_detail"))
    )


def clean_overrides(overrides: DataFrame) -> DataFrame:
    """One row per clean upper-case name whose entries all carry the same labels.

    Names repeated with conflicting labels are dropped, so they are never
    applied (see :func:`override_conflicts` for the report).
    """
    require_columns(overrides, ["payee_name_upper", "payee_type_manual", "payee_type_detail_manual"], "overrides")
    keyed = overrides.select(
        match_name("payee_name_upper").alias("payee_name_clean"),
        clean_text("payee_type_manual").alias("payee_type_manual"),
        clean_text("payee_type_detail_manual").alias("payee_type_detail_manual"),
    ).filter(F.col("payee_name_clean").isNotNull())
    per_name = keyed.groupBy("payee_name_clean").agg(
        F.count_distinct(F.struct("payee_type_manual", "payee_type_detail_manual")).alias("_labels"),
        F.min(F.struct("payee_type_manual", "payee_type_detail_manual")).alias("_label"),
    )
    return per_name.filter(F.col("_labels") == 1).select(
        "payee_name_clean", "_label.payee_type_manual", "_label.payee_type_detail_manual"
    )


def override_conflicts(overrides: DataFrame) -> DataFrame:
    """Names that occur more than once, with their number of distinct label pairs."""
    keyed = overrides.select(
        match_name("payee_name_upper").alias("payee_name_upper"),
        F.struct(clean_text("payee_type_manual"), clean_text("payee_type_detail_manual")).alias("_label"),
    )
    return (
        keyed.groupBy("payee_name_upper")
        .agg(F.count(F.lit(1)).alias("n_entries"), F.count_distinct("_label").alias("n_labels"))
        .filter(F.col("n_entries") > 1)
        .withColumn("conflicting", F.col("n_labels") > 1)
    )


def apply_overrides(df: DataFrame, overrides: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Replace both labels where the clean upper-case name has a usable override.

    Sets ``flag_manual_override``; ``rule_overlap_count`` is left as the rules
    computed it. The override table is broadcast only when it has at most
    ``max_broadcast_rows`` rows; otherwise Spark joins it by shuffle.
    """
    usable = broadcast_if_small(clean_overrides(overrides), max_broadcast_rows)
    joined = df.join(usable, "payee_name_clean", "left")
    hit = F.col("payee_type_manual").isNotNull()
    return joined.withColumns(
        {
            "flag_manual_override": hit,
            "payee_type": F.when(hit, F.col("payee_type_manual")).otherwise(F.col("payee_type")),
            "payee_type_detail": F.when(hit, F.col("payee_type_detail_manual")).otherwise(
                F.col("payee_type_detail")
            ),
        }
    ).drop("payee_type_manual", "payee_type_detail_manual")


def drop_working_columns(df: DataFrame, prefix: str = "flag_", keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop helper flags; ``rule_overlap_count`` and ``payee_name_clean`` stay."""
    return df.drop(*[c for c in df.columns if c.startswith(prefix) and c not in keep])


def classify_payees(
    df: DataFrame,
    overrides: DataFrame | None = None,
    name_col: str = "formatted_payee_name",
    rules: RuleSet = DEFAULT_RULES,
    keep_flags: bool = False,
) -> DataFrame:
    """Full classification: flags, ordered rules, overrides, then tidy-up."""
    out = df.transform(lambda d: rule_flags(d, name_col, rules)).transform(lambda d: classify_detail(d, rules))
    if overrides is not None:
        out = apply_overrides(out, overrides)
    else:
        out = out.withColumn("flag_manual_override", F.lit(False))
    return out if keep_flags else drop_working_columns(out, keep=("flag_manual_override",))


def classify_substring(df: DataFrame, name_col: str = "formatted_payee_name") -> DataFrame:
    """Add ``payee_category_draft`` from the first-draft substring rules."""
    name = F.coalesce(match_name(name_col), F.lit(""))
    draft: Column | None = None
    for label, words in SUBSTRING_RULES:
        cond = F.lit(False)
        for w in words:
            cond = cond | F.contains(name, F.lit(w))
        draft = F.when(cond, label) if draft is None else draft.when(cond, label)
    return df.withColumn("payee_category_draft", draft.otherwise(SUBSTRING_DEFAULT))
