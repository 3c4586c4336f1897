"""Keyword-based classification of jobs into categories ("portfolios")."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterfold.functions.nested import let

# Categories in order of precedence, each mapped to its matching substrings.
PORTFOLIO_KEYWORDS = {
    "Software Engineering": (
        "software",
        "engineer",
        "developer",
        "swe",
        "backend",
        "frontend",
        "full stack",
        "fullstack",
    ),
    "Data Science": (
        "data scien",
        "machine learning",
        "ml engineer",
        "data analyst",
        "analytics",
    ),
    "Product Management": ("product manag", "product lead", "product owner"),
    "Design": ("design", "ux", "ui", "creative"),
    "Sales": ("sales", "account exec", "business develop", "bdr"),
    "Marketing": ("marketing", "growth", "brand", "content"),
    "Finance": ("finance", "accounting", "fp&a", "controller"),
    "Human Resources": ("hr ", "human resources", "recruiter", "talent", "people ops"),
    "Operations": ("operations", "ops manager", "logistics", "supply chain"),
    "Executive": (
        "ceo",
        "cto",
        "cfo",
        "coo",
        "founder",
        "co-founder",
        "vp ",
        "vice president",
        "director",
        "head of",
    ),
}
OTHER = "Other"
PORTFOLIOS = (*PORTFOLIO_KEYWORDS, OTHER)


def classify_keywords(
    text: Column | str,
    rules: Mapping[str, Sequence[str]] = PORTFOLIO_KEYWORDS,
    default: str = OTHER,
) -> Column:
    """Return the first label with a keyword that occurs in the lowercased text.

    Keywords match as substrings, so ``Recruiter`` is classified as Design because it contains ``ui``.
    """

    def match_first_label(lowercase_text: Column) -> Column:
        labels = (
            F.when(reduce(operator.or_, map(lowercase_text.contains, keywords)), label)
            for label, keywords in rules.items()
            if keywords
        )
        return F.coalesce(*labels, F.lit(default))

    # Referencing the text once per keyword would prevent Catalyst from pruning its parent struct.
    return let(F.lower(text), match_first_label)
