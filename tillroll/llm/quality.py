"""Quality rules: reject texts whose statistics lie far from what is usual for their language and source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillroll.llm.common import join_hot, word_array

#: Each statistic that the rules compare, with the least spread that counts as usual. Without it, a
#: group whose texts hardly vary would reject every text with one odd character.
STATISTICS = {"word_length": 0.15, "symbols": 0.06, "dup_lines": 0.2, "repeats": 0.25, "capitals": 0.12}
#: Groups whose figures are sent to all tasks: some 10 MB.
MOST_SENT = 50_000


def text_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """Word and symbol counts of whole texts; a null text counts as empty.

    Adds n_words, word_chars, n_symbols, n_lines (lines with a word), n_dup_lines (equal to an
    earlier one), n_repeat_words (words in three-word windows that occur twice or more) and
    n_capitals (words of two letters or more in capitals) to the kept columns."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        *keep, text.alias("text"), word_array(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    n = F.size("words")
    words = F.col("words")
    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.xxhash64(
        F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)))).otherwise(F.array().cast("array<bigint>"))
    rows = rows.select(
        *keep, n.cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda a, w: a + F.length(w)).alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: (F.length(w) > 1) & (w == F.upper(w)) & (w != F.lower(w))))
        .cast("long").alias("n_capitals"), windows.alias("windows"))
    # Equal windows lie side by side once sorted; most texts have none and skip the sort.
    has_equal = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("sorted", F.when(has_equal, F.array_sort(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    s = F.col("sorted")
    repeated = F.filter(s, lambda x, j: F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
                        | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False)))
    rows = rows.withColumn("starts", F.array_sort(F.transform(repeated, lambda x: x["i"])))
    covered = F.zip_with("starts", F.slice("starts", F.lit(2), F.size("starts")), lambda a, b: F.least(F.lit(3), b - a))
    return rows.withColumn("n_repeat_words", F.when(F.col("starts").isNull(), F.lit(0)).otherwise(
        F.aggregate(covered, F.lit(0), lambda a, x: a + x)).cast("long")).drop("windows", "sorted", "starts")


def _squared(names: list[str], center: str, factor: str) -> Column:
    """Mahalanobis distance by forward substitution in the rows of a Cholesky factor."""
    solved: list[Column] = []
    for i, x in enumerate(names):
        rest = reduce(lambda a, b: a - b, (F.col(f"{factor}_{i}_{j}") * solved[j] for j in range(i)),
                      F.col(x) - F.col(f"{center}_{i}"))
        solved.append(rest / F.col(f"{factor}_{i}_{i}"))
    return reduce(lambda a, b: a + b, (z * z for z in solved))


def _cholesky(params: DataFrame, size: int) -> DataFrame:
    """Replace the covariances c_i_j by their Cholesky factor f_i_j, one column at a time."""
    for j in range(size):
        for i in range(j, size):
            rest = reduce(lambda a, b: a - b, (F.col(f"f_{i}_{k}") * F.col(f"f_{j}_{k}") for k in range(j)),
                          F.col(f"c_{i}_{j}"))
            params = params.withColumn(f"f_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"f_{j}_{j}"))
    return params


def _join_groups(points: DataFrame, params: DataFrame, group: str, groups: int) -> DataFrame:
    """Join points to their group's row of figures, which is sent to all tasks unless there are too many ``groups``."""
    if groups <= MOST_SENT:
        return points.join(F.broadcast(params), group, "left")
    return join_hot(points, params, group, "doc_id", "left")


def minimum_covariance(points: DataFrame, group: str, statistics: dict[str, float], prior: Row | None = None,
                       prior_rows: int = 200, share: float = 0.75, steps: int = 3) -> DataFrame:
    """Robust centre and covariance of each group's points: one row a group, with u_i, f_i_j, middle and scale.

    Starting from medians, each step keeps the ``share`` of points nearest to the present estimate
    and takes their mean and covariance, which shrinks the covariance's determinant. Distances are
    scaled so that their median is that of normal data. The least spreads are added to the variances.

    ``prior``, such a row for all groups together, counts like ``prior_rows`` points more in each group. So a
    group of a few points is judged much like all, and the more it has, the more by itself."""
    names, p = list(statistics), len(statistics)
    pairs = [(i, j) for i in range(p) for j in range(i + 1)]
    own = F.col("n") / (F.col("n") + (prior_rows if prior else 0))

    def shrunk(name: str, value: float) -> Column:
        return own * F.col(name) + (1 - own) * value if prior else F.col(name)

    params = points.groupBy(group).agg(*(F.percentile_approx(x, 0.5).alias(f"u_{i}") for i, x in enumerate(names)))
    for i, j in pairs:
        params = params.withColumn(f"f_{i}_{j}", F.lit(statistics[names[i]] if i == j else 0.0))
    normal_median = p * (1 - 2 / (9 * p)) ** 3
    params = params.checkpoint()
    groups = params.count()
    for _ in range(steps):
        rows = _join_groups(points, params, group, groups).select(
            "doc_id", group, *names, _squared(names, "u", "f").alias("d2"))
        edge = rows.groupBy(group).agg(F.percentile_approx("d2", share).alias("edge"))
        near = _join_groups(rows, edge, group, groups).where(F.col("d2") <= F.col("edge"))
        params = near.groupBy(group).agg(
            F.count("*").alias("n"), *(F.avg(x).alias(f"u_{i}") for i, x in enumerate(names)),
            *(F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs))
        for i, x in enumerate(names):
            params = params.withColumn(f"c_{i}_{i}", F.col(f"c_{i}_{i}") + statistics[x] ** 2)
        if prior:
            params = params.withColumns({f"u_{i}": shrunk(f"u_{i}", prior[f"u_{i}"]) for i in range(p)} | {
                f"c_{i}_{j}": shrunk(f"c_{i}_{j}", sum(prior[f"f_{i}_{k}"] * prior[f"f_{j}_{k}"] for k in range(j + 1)))
                for i, j in pairs})
        params = _cholesky(params, p).select(group, *(f"u_{i}" for i in range(p)), *(f"f_{i}_{j}" for i, j in pairs)).checkpoint()
    middle = (_join_groups(points, params, group, groups).groupBy(group)
              .agg(F.count("*").alias("n"), F.log(F.percentile_approx(_squared(names, "u", "f"), 0.5) + 1e-9).alias("middle"))
              .withColumn("middle", shrunk("middle", prior and prior["middle"])).drop("n"))
    # Only ever widen: the least spreads already make tight groups look closer than normal data.
    return params.join(middle, group).withColumn("scale", F.greatest(F.lit(1.0), F.exp("middle") / normal_median))


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, prior_rows: int = 200,
                  deviations: float = 3.5) -> DataFrame:
    """Reject short or repetitive texts, then texts that are outliers in their language and source.

    The second rule compares vectors of mean word length (log) and the shares of symbols, repeated
    lines, repeated words and words in capitals (square roots) by Mahalanobis distance from a
    minimum-covariance-determinant estimate of texts that pass the first rule. The limit is the
    distance that normal data exceed by ``deviations`` standard deviations. Each group has its own
    estimate, in which that of all texts counts like ``prior_rows`` texts more.

    Returns doc_id, the counts of ``text_counts``, base_failed, distance and kept. A null text
    counts as empty and fails; null languages and sources are values of their own. Rows that repeat
    a doc_id are judged apart. An empty table gives no rows; other columns are ignored.
    """
    counts = text_counts(docs, "doc_id", "lang", "source")
    words = F.greatest(F.col("n_words"), F.lit(1))
    root = lambda part, whole: F.sqrt(F.col(part) / F.greatest(whole, F.lit(1)))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    rows = counts.withColumns({
        "base_failed": failed, "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbols": root("n_symbols", F.col("word_chars")), "dup_lines": root("n_dup_lines", F.col("n_lines")),
        "repeats": root("n_repeat_words", words), "capitals": root("n_capitals", words),
        "own": F.to_json(F.struct("lang", "source"))}).drop("lang", "source").checkpoint()
    usual = rows.where(~F.col("base_failed")).select("doc_id", "own", *STATISTICS)
    prior = minimum_covariance(usual.withColumn("own", F.lit("")), "own", STATISTICS).first()
    params = minimum_covariance(usual, "own", STATISTICS, prior, prior_rows).checkpoint()
    p = len(STATISTICS)
    limit = p * (1 - 2 / (9 * p) + deviations * (2 / (9 * p)) ** 0.5) ** 3
    distance = _squared(list(STATISTICS), "u", "f") / F.col("scale")
    return _join_groups(rows, params, "own", params.count()).select(
        *(c for c in counts.columns if c not in ("lang", "source")), "base_failed",
        F.sqrt(distance).alias("distance"), *STATISTICS,
        (~F.col("base_failed") & F.coalesce(distance <= limit, F.lit(True))).alias("kept"))
