"""Quality rules: fixed limits, then robust multivariate outliers.

Each document gets statistics of its words, symbols and repeats. Among the
documents within the fixed limits, the mean and covariance of the transformed
statistics are estimated per language and source from the rows that lie
closest together (minimum covariance determinant). Documents far from their
group by Mahalanobis distance are rejected. Everything is built from Spark's
own column functions and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.tables import saved
from cabflow.sources.tables import read_table

WINDOW_WORDS = 8
MIN_WORDS = 20
PARTS = 16
_SPACE = r"[\x20\x09-\x0D]"
_STATS = "_text_statistics_"

#: Variance added to each transformed statistic: what a difference of no matter looks like.
FEATURES = {
    "length": (lambda s: F.log1p(s["n_words"]), 0.5),
    "word_length": (lambda s: s["word_chars"] / s["n_words"], 0.5),
    "symbols": (lambda s: F.log1p(1000 * s["n_symbols"] / s["word_chars"]), 0.5),
    "repeats": (lambda s: F.log1p(100 * s["n_repeat_words"] / s["n_words"]), 0.5),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Number of words inside windows of eight words that stand in the text twice or more."""
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(ordered, lambda s: F.filter(s, lambda x, k: F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False))
                                                    | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))))
        return F.aggregate(F.sort_array(F.transform(repeated, lambda x: x["i"])),
                           F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
                           lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW_WORDS), i - acc["last"])).alias("n"), i.alias("last")),
                           lambda acc: acc["n"])

    windows = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW_WORDS),
                                    lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(WINDOW_WORDS)]))
    several = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    return F.when(F.size(words) > WINDOW_WORDS, _let(windows(words), several)).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; all 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, _SPACE + "+"), "")
    return _let(words, lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        (F.length(text) - F.regexp_count(text, F.lit(_SPACE))).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _repeat_words(w).cast("bigint").alias("n_repeat_words")))


def base_failed(stats: Column) -> Column:
    """Too few words, or over 30 % of them in repeated windows."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])


def _squared_distance(value: Callable[[str], Column], estimate: Callable[[str], Column]) -> Column:
    """Squared Mahalanobis distance by forward substitution with the Cholesky factor low_x_y."""
    solved: list[Column] = []
    for i, x in enumerate(FEATURES):
        rest = value(x) - estimate(f"mean_{x}")
        for y, z in zip(list(FEATURES)[:i], solved):
            rest = rest - estimate(f"low_{x}_{y}") * z
        solved.append(rest / estimate(f"low_{x}_{x}"))
    return sum((z * z for z in solved), F.lit(0.0))


def _estimates(rows: DataFrame, features: list[str]) -> DataFrame:
    """Mean and Cholesky factor of the regularised covariance per group."""
    pairs = [(x, y) for i, x in enumerate(features) for y in features[:i + 1]]
    out = rows.groupBy("group").agg(*[F.avg(x).alias(f"mean_{x}") for x in features], *[F.covar_pop(x, y).alias(f"low_{x}_{y}") for x, y in pairs])
    for i, x in enumerate(features):
        for j, y in enumerate(features[:i + 1]):
            value = F.col(f"low_{x}_{y}") + (FEATURES[x][1] if x == y else 0.0)
            for z in features[:j]:
                value = value - F.col(f"low_{x}_{z}") * F.col(f"low_{y}_{z}")
            out = out.withColumn(f"low_{x}_{y}", F.sqrt(value) if x == y else value / F.col(f"low_{y}_{y}"))
    return out


def _joined(rows: DataFrame, per_group: DataFrame) -> DataFrame:
    """Add a small table's row of its group to each row. A large group is dealt out in parts."""
    return rows.join(per_group.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), ["group", "part"])


def fit_groups(spark: SparkSession, rows: DataFrame, share: float = 0.75, steps: int = 3) -> DataFrame:
    """Robust mean and covariance factor per group of ``rows`` (group, part, features).

    Starts from the rows nearest to the group's medians and repeats the
    concentration step: estimate from the chosen rows, then choose the
    ``share`` of rows that are nearest by the new distance. Quantiles are
    approximate ones, which Spark merges from partial summaries, so no group
    has to fit into one task.
    """
    features = list(FEATURES)
    medians = rows.groupBy("group").agg(*[F.percentile_approx(x, 0.5).alias(f"mean_{x}") for x in features])
    estimates = saved(spark, medians.select("*", *[F.lit(FEATURES[x][1] ** 0.5 if x == y else 0.0).alias(f"low_{x}_{y}")
                                                   for i, x in enumerate(features) for y in features[:i + 1]]), "quality-start")
    for _ in range(steps):
        placed = _joined(rows, estimates).select("group", "part", *features, _squared_distance(F.col, F.col).alias("distance"))
        limits = placed.groupBy("group").agg(F.percentile_approx("distance", share).alias("limit"))
        estimates = saved(spark, _estimates(_joined(placed, limits).where("distance <= limit"), features), "quality-estimates")
    return estimates


def judge_quality(spark: SparkSession, documents: DataFrame, max_distance: float = 6.0, min_group: int = 200) -> DataFrame:
    """``documents`` with their statistics in one struct column, and columns base_failed, distance and kept.

    ``documents`` has text, lang and source. Groups are (lang, source), nulls
    included; those with fewer than ``min_group`` documents within the fixed
    limits are pooled. A null, empty or blank text has no words and fails the
    fixed limits; it takes no part in the estimates and has no distance.
    Columns of these names in the input are replaced; repeated rows repeat.
    """
    columns = [c for c in documents.columns if c not in ("base_failed", "distance", "kept")]
    table = saved(spark, documents.select(*columns, text_statistics(F.col("text")).alias(_STATS)), "quality-statistics")
    stats, own = F.col(_STATS), F.to_json(F.struct("lang", "source"))
    passing = table.where(~base_failed(stats))
    large = passing.groupBy(own.alias("large_group")).count().where(F.col("count") >= min_group).select("large_group")
    values = [f(stats).alias(x) for x, (f, _) in FEATURES.items()]
    rows = saved(spark, passing.select(own.alias("own"), *values).join(large, F.col("own") == F.col("large_group"), "left")
                 .select(F.coalesce("large_group", F.lit("")).alias("group"),
                         (F.monotonically_increasing_id() % PARTS).cast("int").alias("part"), *FEATURES), "quality-features")
    estimates = fit_groups(spark, rows)
    # A group without estimates of its own is pooled.
    prefixed = estimates.select(F.struct("*").alias("_estimate_"))
    pooled = prefixed.where("_estimate_.group = ''").select(F.col("_estimate_").alias("_pooled_"), F.lit(1).alias("_one_"))
    placed = (table.withColumns({"_own_": own, "_one_": F.lit(1)})
              .join(prefixed, F.col("_own_") == F.col("_estimate_.group"), "left").join(F.broadcast(pooled), "_one_", "left"))
    judged = placed.select(*columns, _STATS, F.coalesce("_estimate_", "_pooled_").alias("_estimate_"))
    distance = F.when(~base_failed(stats), F.sqrt(_squared_distance(lambda x: FEATURES[x][0](stats), lambda x: F.col("_estimate_")[x])))
    return judged.select(*columns, _STATS, base_failed(stats).alias("base_failed"), distance.alias("distance")).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(True)))


def keep_good_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` with all columns, without the rows that the rules reject."""
    return judge_quality(spark, documents).where("kept").select(*documents.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document of the corpus."""
    documents = read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    return judge_quality(spark, documents).select("doc_id", f"{_STATS}.*", "base_failed", "kept", "distance")
