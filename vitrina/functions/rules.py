"""Rule-based price segments.

A listing gets one of four segments from per-platform price thresholds, or,
when it has no price but a name, from keywords in the name.  Rules are plain
data compiled into one CASE expression, so Catalyst folds the literals and the
whole decision runs in generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUDGET, MID, PREMIUM, LUXURY = "Бюджетный", "Средний", "Премиум", "Люкс"
SEGMENTS = (BUDGET, MID, PREMIUM, LUXURY)

# Lower bounds (roubles, inclusive) of the mid, premium and luxury segments per
# platform; anything below the first bound is budget.  Platforms not listed,
# including ozon, use the "default" row.
THRESHOLDS = {
    "avito": (10_000_000, 30_000_000, 100_000_000),
    "citilink": (40_000, 100_000, 300_000),
    "wildberries": (30_000, 80_000, 200_000),
    "default": (50_000, 150_000, 500_000),
}

# Name keywords (plain substrings of the lower-cased name), tried in this
# order when a listing has no price.  Note that "премиум" means luxury here.
KEYWORDS = (
    (LUXURY, ("rtx 4090", "rtx 5090", "i9", "ryzen 9", "премиум")),
    (PREMIUM, ("rtx 4080", "rtx 5080", "i7", "gaming", "игровой")),
    (BUDGET, ("бюджетный", "эконом", "office", "офисный", "celeron", "i3")),
)

KEYWORD_CONFIDENCE = 0.7
THRESHOLD_CONFIDENCE = 0.9
FALLBACK_CONFIDENCE = 0.5


@dataclass(frozen=True)
class SegmentRules:
    thresholds: dict = field(default_factory=lambda: dict(THRESHOLDS))
    keywords: tuple = KEYWORDS

    def keyword_segment(self, name: Column) -> Column:
        """First keyword list matching the lower-cased name, else NULL."""
        lowered = F.lower(name)
        expr = None
        for segment, words in self.keywords:
            cond = None
            for word in words:
                hit = lowered.contains(word)
                cond = hit if cond is None else cond | hit
            expr = F.when(cond, F.lit(segment)) if expr is None else expr.when(cond, F.lit(segment))
        return expr

    def keyword_flags(self, name: Column) -> dict[str, Column]:
        """One 0/1 column per keyword list, each tested independently."""
        lowered = F.lower(name)
        flags = {}
        for segment, words in self.keywords:
            cond = None
            for word in words:
                hit = lowered.contains(word)
                cond = hit if cond is None else cond | hit
            flags[segment] = cond.cast("int")
        return flags

    def threshold_segment(self, price: Column, platform: Column) -> Column:
        def by(bounds):
            mid, premium, luxury = bounds
            return (F.when(price >= luxury, F.lit(LUXURY))
                    .when(price >= premium, F.lit(PREMIUM))
                    .when(price >= mid, F.lit(MID))
                    .otherwise(F.lit(BUDGET)))
        expr = None
        for plat, bounds in self.thresholds.items():
            if plat == "default":
                continue
            cond = platform == plat
            expr = F.when(cond, by(bounds)) if expr is None else expr.when(cond, by(bounds))
        default = by(self.thresholds["default"])
        return default if expr is None else expr.otherwise(default)

    def classify(self, price: Column, platform: Column, name: Column) -> Column:
        """``struct(segment, confidence)`` of one listing.

        NULL price counts as 0 and NULL name as ''.  Price 0 with a name is
        decided by keywords (0.7) or falls to mid (0.5); a negative price is
        mid (0.5); everything else goes by the platform thresholds (0.9).
        """
        p = F.coalesce(price, F.lit(0))
        n = F.coalesce(name, F.lit(""))
        kw = self.keyword_segment(n)
        unpriced = (p == 0) & (n != "")
        segment = (F.when(unpriced, F.coalesce(kw, F.lit(MID)))
                   .when(p < 0, F.lit(MID))
                   .otherwise(self.threshold_segment(p, F.coalesce(platform, F.lit("")))))
        confidence = (F.when(unpriced, F.when(kw.isNotNull(), F.lit(KEYWORD_CONFIDENCE))
                             .otherwise(F.lit(FALLBACK_CONFIDENCE)))
                      .when(p < 0, F.lit(FALLBACK_CONFIDENCE))
                      .otherwise(F.lit(THRESHOLD_CONFIDENCE)))
        return F.struct(segment.alias("segment"), confidence.alias("confidence"))

    def annotate(self, df: DataFrame, price: Column, platform: Column, name: Column,
                 segment: str = "segment", confidence: str = "confidence") -> DataFrame:
        """Add ``segment`` and ``confidence`` columns decided by the rules.

        Same decision as :meth:`classify`, staged in two projections: the
        lower-cased name and its keyword segment are computed once per row
        and then shared by both outputs.  (Spark does not share a common
        subexpression that appears only inside CASE branches, so the
        single-expression form evaluates the keyword test twice.)
        """
        staged = df.select("*", F.coalesce(price, F.lit(0)).alias("_rule_p"),
                           F.coalesce(name, F.lit("")).alias("_rule_n"),
                           F.coalesce(platform, F.lit("")).alias("_rule_pl"))
        staged = staged.select("*", self.keyword_segment(F.col("_rule_n")).alias("_rule_kw"))
        p, n, kw = F.col("_rule_p"), F.col("_rule_n"), F.col("_rule_kw")
        unpriced = (p == 0) & (n != "")
        seg = (F.when(unpriced, F.coalesce(kw, F.lit(MID)))
               .when(p < 0, F.lit(MID))
               .otherwise(self.threshold_segment(p, F.col("_rule_pl"))))
        conf = (F.when(unpriced, F.when(kw.isNotNull(), F.lit(KEYWORD_CONFIDENCE))
                       .otherwise(F.lit(FALLBACK_CONFIDENCE)))
                .when(p < 0, F.lit(FALLBACK_CONFIDENCE))
                .otherwise(F.lit(THRESHOLD_CONFIDENCE)))
        out = staged.select("*", seg.alias(segment), conf.alias(confidence))
        return out.drop("_rule_p", "_rule_n", "_rule_pl", "_rule_kw")

    def as_dict(self) -> dict:
        return {"thresholds": {k: list(v) for k, v in self.thresholds.items()},
                "keywords": [[s, list(w)] for s, w in self.keywords]}

    @staticmethod
    def from_dict(d: dict) -> "SegmentRules":
        return SegmentRules(thresholds={k: tuple(v) for k, v in d["thresholds"].items()},
                            keywords=tuple((s, tuple(w)) for s, w in d["keywords"]))


DEFAULT_RULES = SegmentRules()
