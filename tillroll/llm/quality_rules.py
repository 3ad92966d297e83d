"""Quality rules: plain thresholds, then robust multivariate outliers per language and source.

Every document becomes a short vector of transformed text statistics.  For each
language and source a minimum covariance determinant (MCD) estimate gives the
centre and spread of the bulk of its documents: keep the three quarters of the
documents nearest to the centre, estimate mean and covariance from them, and
repeat until nothing changes.  This is done from several starts, and the one that
ends with the least determinant counts.  A document is rejected when its
Mahalanobis distance from its group's bulk is beyond a chi-square quantile.

A group of few documents says little about its spread.  Its estimate is therefore
mixed with that of its language, and this with that of the whole corpus, by
number of documents; the weight changes gradually and no size is treated apart.

Only sums, counts and mergeable quantile sketches are exchanged between tasks,
so a source that holds a third of the corpus is no hot spot.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import SPACE, read_corpus, stored

GROUP = ["lang", "source"]
#: Estimates are made for each group (0), each language (1) and the whole corpus (2).
SCOPE = ["scope", *GROUP]
#: Transformed statistics and the least spread that each is taken to have, so
#: that a group whose documents nearly all show zero does not reject every other.
AXES = {"word_length": 3.0, "symbols": 0.12, "duplicate_lines": 0.15, "repeated_words": 0.12}
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _windows_repeated(words: Column) -> Column:
    """Hashes of all five-word windows, in order."""
    return F.when(
        F.size(words) >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct ``row`` beside word, line and symbol counts of its text.

    n_words, word_chars (code points in words), n_symbols (characters of
    ``#*$%&|<>``), n_lines (lines with a word), n_dup_lines (those equal to an
    earlier line) and n_repeat_words (words in five-word windows that the text
    holds twice or more).  A NULL or empty text has zero everywhere.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = docs.select(F.struct("*").alias("row"), text.alias("text")).select(
        "row",
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(f"[^{SPACE}]")).alias("lines"),
        F.array_remove(F.split("text", f"[{SPACE}]+"), "").alias("words"),
    )
    windows = parts.select(
        "row",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _windows_repeated(F.col("words")).alias("windows"),
    )
    # Equal windows stand side by side once sorted; only texts that repeat one are sorted.
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    twin = lambda x, i: F.coalesce(F.get("ordered", i)["h"] == x["h"], F.lit(False))
    found = ordered.withColumn(
        "starts",
        F.array_sort(
            F.transform(F.filter("ordered", lambda x, i: twin(x, i + 1) | ((i > 0) & twin(x, i - 1))), lambda x: x["i"])
        ),
    )
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return found.select(
        "row", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", F.coalesce(covered, F.lit(0)).alias("n_repeat_words")
    )


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _axes(length: Column) -> dict[str, Column]:
    """The vector: its noise hardly depends on the length of the text."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": (F.col("word_chars") / words - length) * F.sqrt(F.least(words, F.lit(400))),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "duplicate_lines": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / words),
    }


def _chi_square(x: float, dim: int) -> float:
    """Distribution function for an even number of dimensions."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dim // 2))


def chi_square_quantile(p: float, dim: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi_square(mid, dim) < p else (low, mid)
    return high


PAIRS = [(i, j) for i in range(len(AXES)) for j in range(i + 1)]
MEANS = [f"m_{i}" for i in range(len(AXES))]
SPREADS = [f"c_{i}_{j}" for i, j in PAIRS]


def _same(names: list[str], other: str) -> Column:
    """Equal values in ``names`` and in the columns that carry the prefix ``other``; NULL equals NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{other}{c}")) for c in names], F.lit(True))


def _whitened(estimates: DataFrame) -> DataFrame:
    """Add the inverse of the covariances' Cholesky factor and ``log_det``, their determinant's logarithm."""
    axes = list(AXES)
    out = estimates
    for i, j in PAIRS:
        rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), F.col(f"c_{i}_{j}"))
        out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}"))
    for j in range(len(axes)):
        for i in range(j, len(axes)):
            rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}"), range(j, i), F.lit(1.0 if i == j else 0.0))
            out = out.withColumn(f"w_{i}_{j}", rest / F.col(f"l_{i}_{i}"))
    log_det = reduce(lambda a, b: a + b, [2 * F.log(f"l_{i}_{i}") for i in range(len(axes))])
    return out.select(*estimates.columns, log_det.alias("log_det"), *[f"w_{i}_{j}" for i, j in PAIRS])


def _with_distance(stats: DataFrame, estimates: DataFrame, keys: list[str]) -> DataFrame:
    """``stats`` with the estimates for its ``keys`` and ``distance``, the squared Mahalanobis distance."""
    joined = stats.join(estimates.withColumnsRenamed({c: f"e_{c}" for c in keys}), _same(keys, "e_"), "left")
    x = list(_axes(F.col("length")).values())
    rows = [
        reduce(lambda a, b: a + b, [F.col(f"w_{i}_{j}") * (x[j] - F.col(f"m_{j}")) for j in range(i + 1)]) for i in range(len(x))
    ]
    return joined.withColumn("distance", reduce(lambda a, b: a + b, [r * r for r in rows]))


def _in_scopes(stats: DataFrame) -> DataFrame:
    """The counts of every document three times: for its group, its language and the corpus."""
    lang, source = (F.lit(None).cast(stats.schema[c].dataType).alias(c) for c in GROUP)
    scopes = [(0, "lang", "source"), (1, "lang", source), (2, lang, source)]
    at = F.explode(F.array(*[F.struct(F.lit(n).alias("scope"), a, b) for n, a, b in scopes]))
    return stats.select(at.alias("at"), *COUNTS).select("at.*", *COUNTS)


def _starts(stats: DataFrame) -> DataFrame:
    """Three first estimates of each scope.

    Medians with the least spreads; medians with spreads from the quartiles; and
    mean and covariance of all documents.
    """
    words = F.greatest("n_words", F.lit(1))
    centre = stats.groupBy(*SCOPE).agg(
        F.percentile_approx(F.col("word_chars") / words, 0.5, 1000).alias("length"), F.count("*").alias("members")
    )
    x = list(_axes(F.col("length")).values())
    whole = (
        stats.join(centre.withColumnsRenamed({c: f"e_{c}" for c in SCOPE}), _same(SCOPE, "e_"))
        .groupBy(*SCOPE)
        .agg(
            F.first("length").alias("length"),
            F.first("members").alias("members"),
            *[F.percentile_approx(a, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, a in enumerate(x)],
            *[F.avg(a).alias(f"a_{i}") for i, a in enumerate(x)],
            *[F.covar_pop(x[i], x[j]).alias(f"v_{i}_{j}") for i, j in PAIRS],
        )
    )
    least = [F.lit(f * f) for f in AXES.values()]
    between = [F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, 2) for i in range(len(x))]
    medians = [F.col(f"q_{i}")[1] for i in range(len(x))]
    apart = lambda spreads: [F.greatest(spreads[i], least[i]) if i == j else F.lit(0.0) for i, j in PAIRS]
    together = [F.greatest(f"v_{i}_{j}", least[i]) if i == j else F.col(f"v_{i}_{j}") for i, j in PAIRS]
    starts = [
        ([F.lit(0.0)] * len(x), apart(least)),
        (medians, apart(between)),
        ([F.col(f"a_{i}") for i in range(len(x))], together),
    ]
    rows = [
        F.struct(F.lit(n).alias("start"), *[c.alias(name) for c, name in zip([*means, *spreads], [*MEANS, *SPREADS])])
        for n, (means, spreads) in enumerate(starts)
    ]
    return whole.select(*SCOPE, "length", "members", F.inline(F.array(*rows)))


def _concentrated(stats: DataFrame, estimates: DataFrame, keep: float) -> DataFrame:
    """New estimates from the share ``keep`` of documents nearest to the old ones; ``before`` is the old log_det."""
    keys, dim = [*SCOPE, "start"], len(AXES)
    limits = _with_distance(stats, estimates, SCOPE).groupBy(*keys).agg(F.percentile_approx("distance", keep, 1000).alias("limit"))
    bounded = estimates.join(limits.withColumnsRenamed({c: f"n_{c}" for c in keys}), _same(keys, "n_")).drop(*[f"n_{c}" for c in keys])
    x = list(_axes(F.col("length")).values())
    moments = (
        _with_distance(stats, bounded, SCOPE)
        .where("distance <= limit")
        .groupBy(*keys)
        .agg(
            *[F.first(c).alias(name) for c, name in [("length", "length"), ("members", "members"), ("log_det", "before")]],
            *[F.avg(a).alias(name) for a, name in zip(x, MEANS)],
            *[F.covar_pop(x[i], x[j]).alias(name) for (i, j), name in zip(PAIRS, SPREADS)],
        )
    )
    # The nearest documents spread less than all do.
    factor = keep / _chi_square(chi_square_quantile(keep, dim), dim + 2)
    floors = [f * f for f in AXES.values()]
    spread = {
        name: F.greatest(F.col(name) * factor, F.lit(floors[i])) if i == j else F.col(name) * factor
        for (i, j), name in zip(PAIRS, SPREADS)
    }
    return stored(_whitened(moments.withColumns(spread)), "quality-bulk")


def fit_bulk(stats: DataFrame, keep: float = 0.75, most_steps: int = 20) -> DataFrame:
    """MCD estimates of each group, language and the corpus, one row a scope.

    ``stats`` has the counts of :func:`text_statistics` with lang and source.
    Two steps from every start show which one leads to the least determinant; it
    is followed until no determinant changes, for ``most_steps`` at most.
    """
    documents = _in_scopes(stats)
    estimates = stored(_whitened(_starts(documents)), "quality-bulk")
    for _ in range(2):
        estimates = _concentrated(documents, estimates, keep)
    rest = [c for c in estimates.columns if c not in (*SCOPE, "log_det", "start")]
    best = estimates.groupBy(*SCOPE).agg(F.min(F.struct("log_det", "start", *rest)).alias("best")).select(*SCOPE, "best.*")
    for _ in range(most_steps):
        best = _concentrated(documents, best, keep)
        if not best.where(F.abs(F.col("before") - F.col("log_det")) > 1e-6).head(1):
            break
    return best


def _mixed(own: DataFrame, wider: DataFrame, on: list[str], weight: float, columns: list[str]) -> DataFrame:
    """``own`` with ``columns`` averaged with the next wider scope, which counts as ``weight`` documents."""
    share = F.col("members") / (F.col("members") + F.lit(float(weight)))
    wider = wider.select(*[F.col(c).alias(f"p_{c}") for c in [*SCOPE, *columns]])
    joined = own.join(wider, _same(on, "p_") & (F.col("scope") + 1 == F.col("p_scope")))
    mixed = {c: share * F.col(c) + (1 - share) * F.col(f"p_{c}") for c in columns}
    return joined.withColumns(mixed).select(*own.columns)


def fit_groups(stats: DataFrame, weight: float) -> DataFrame:
    """The estimate that each language and source is judged by, one row a group.

    It is mixed with that of the language, and this with that of the corpus; each
    wider scope counts as ``weight`` documents.  Word lengths are only compared
    within a language.  The corpus itself is mixed with twice the least spreads,
    so that a handful of documents rejects next to nothing.
    """
    bulk = fit_bulk(stats).select(*SCOPE, "length", "members", *MEANS, *SPREADS)
    group, language, corpus = (bulk.where(F.col("scope") == n) for n in range(3))
    share = F.col("members") / (F.col("members") + F.lit(float(weight)))
    wide = [4 * f * f for f in AXES.values()]
    corpus = corpus.withColumns(
        {name: share * F.col(name) + (1 - share) * (wide[i] if i == j else 0.0) for (i, j), name in zip(PAIRS, SPREADS)}
    )
    language = _mixed(language, corpus, [], weight, [*MEANS, *SPREADS])
    group = _mixed(group, language, ["lang"], weight, ["length", *MEANS, *SPREADS])
    return stored(_whitened(group).drop("scope"), "quality-bulk")


def judge_counts(numbers: DataFrame, confidence: float = 0.999999, weight: float = 30) -> DataFrame:
    """Add distance, base_failed and kept to counts that carry lang and source."""
    return _judged(numbers, fit_groups(numbers, weight), confidence)


def keep_good(docs: DataFrame, confidence: float = 0.999999, weight: float = 30) -> DataFrame:
    """The rows of ``docs`` that pass the plain thresholds and are no outliers.

    ``docs`` has text, lang and source; further columns pass through whatever
    their names.  NULL languages and sources form groups of their own.  A group's
    estimate is mixed with that of its language and of the whole corpus, which
    count as ``weight`` documents each.  Equal documents of a group get equal
    verdicts; an empty table gives an empty result.
    """
    stats = text_statistics(docs).select("*", *[f"row.{c}" for c in GROUP])
    bulk = fit_groups(stored(stats.drop("row"), "quality-statistics"), weight)
    return _judged(stats, bulk, confidence).where("kept").select("row.*")


def _judged(stats: DataFrame, bulk: DataFrame, confidence: float) -> DataFrame:
    limit = chi_square_quantile(confidence, len(AXES))
    # One sum for both rules: as two conditions, a filter on the first would be moved below
    # the projections that count a text's words and repeat all of their work.
    failed = base_failed().cast("double") * 1e12
    scored = _with_distance(stats, bulk, GROUP)
    return scored.withColumns({"base_failed": base_failed(), "kept": F.col("distance") + failed <= limit})


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every row of ``documents``; each text is read once."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", *GROUP)
    numbers = text_statistics(docs).select("row.doc_id", *[f"row.{c}" for c in GROUP], *COUNTS)
    return judge_counts(stored(numbers, "quality-statistics")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
