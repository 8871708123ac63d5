"""Quality rules whose cut-offs come with a guarantee on false rejections.

Fixed rules reject very short and very repetitive texts.  On top of them, the
ratios of :data:`RATIOS` get cut-offs per stratum (by default the language),
which together form one rule.  Labelled good documents are the holdout: a rule is
used only if an exact binomial test shows that it rejects fewer than ``max_loss``
of the good documents beyond those that the fixed rules reject.  The rules are
tested from the loosest to the strictest and the first failure ends the sequence,
so that no correction is needed along it.  The order in which the ratios tighten
is learned from the bad documents and a few good ones that are left out of the
tests.  A stratum with too few labels for a test of its own gets the rule
certified on all strata pooled, as far as its own labels do not speak against it.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.text import SPACES, lines_of, stored, words_of

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Each ratio is high in bad texts; all lie between 0 and 1.
RATIOS = {
    "symbol_ratio": "least(1.0D, n_symbols / greatest(word_chars, 1))",
    "shout_ratio": "least(1.0D, n_shouts / greatest(n_words, 1))",
    "repeated_line_ratio": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_ratio": "n_repeat_words / greatest(n_words, 1)",
}
#: Candidate cut-offs from the loosest to the strictest.
CUTOFFS = [round(0.95 - 0.05 * i, 2) for i in range(18)] + [0.08, 0.06, 0.04, 0.02]
#: One good document of so many helps to order the rules instead of testing them.
ORDER_SHARE = 20


def _repeated_words(frame: DataFrame) -> DataFrame:
    """Count the words lying in 3-word windows that occur at least twice.

    Every window becomes one long: its hash, with the low bits replaced by the
    window's position.  Sorting these longs brings equal windows together, and
    neighbours with equal hashes are compared word by word.
    """
    frame = frame.withColumn("_bits", F.length(F.bin("n_words"))).withColumn(
        "_keys",
        F.expr(
            """if(n_words < 3, array(), sort_array(transform(sequence(0, int(n_words) - 3), i ->
                 shiftleft(xxhash64(_words[i], _words[i + 1], _words[i + 2]), _bits) | bigint(i))))"""
        ),
    )
    position = "int({} & (shiftleft(1L, _bits) - 1))"
    same_words = " AND ".join(
        f"_words[{position.format('_keys[j]')} + {k}] = _words[{position.format('_keys[j - 1]')} + {k}]" for k in range(3)
    )
    frame = frame.withColumn(
        "_again",
        F.expr(
            f"""if(n_words < 4, array(), filter(sequence(1, size(_keys) - 1), j ->
                  shiftright(_keys[j], _bits) = shiftright(_keys[j - 1], _bits) AND {same_words}))"""
        ),
    )
    pair = f"array({position.format('_keys[j - 1]')}, {position.format('_keys[j]')})"
    starts = f"array_distinct(flatten(transform(_again, j -> {pair})))"
    return frame.withColumn(
        "n_repeat_words",
        F.expr(f"bigint(size(array_distinct(flatten(transform({starts}, p -> array(p, p + 1, p + 2))))))"),
    )


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row of counts per document: words, their characters, symbols, repeated lines and repeated words.

    A null text counts as an empty one.  ``keep`` names further columns to carry along.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    with_words = docs.select(
        F.col(id_col).alias("doc_id"), *[F.col(c) for c in keep or []], text.alias("_text"), words_of(text).alias("_words")
    )

    def length_without(chars: str) -> Column:
        return F.length(F.translate("_text", chars, "")).cast("long")

    lines = F.filter(lines_of(F.col("_text")), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = with_words.select(
        "doc_id",
        *(keep or []),
        "_words",
        F.size("_words").cast("long").alias("n_words"),
        length_without(SPACES).alias("word_chars"),
        (F.length("_text") - length_without(SYMBOLS)).alias("n_symbols"),
        (F.length("_text") - length_without("!")).alias("n_shouts"),
        lines.alias("_lines"),
    ).select(
        "*",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    )
    measured = _repeated_words(counted.drop("_lines"))
    return measured.select(
        "doc_id", *(keep or []), "n_words", "word_chars", "n_symbols", "n_shouts", "n_lines", "n_dup_lines", "n_repeat_words"
    )


def binomial_tail(failures: int, trials: int, rate: float) -> float:
    """The probability of at most ``failures`` failures in ``trials`` at ``rate``."""
    total = 0.0
    for i in range(failures + 1):
        log_term = math.lgamma(trials + 1) - math.lgamma(i + 1) - math.lgamma(trials - i + 1)
        total += math.exp(log_term + i * math.log(rate) + (trials - i) * math.log1p(-rate))
    return min(1.0, total)


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _order_rules(good: tuple[np.ndarray, np.ndarray], bad: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Rules from the loosest to the strictest, as the number of cut-offs that each ratio has taken.

    The next ratio to tighten is the one that costs the fewest good documents,
    and among equals the one that can still catch the most bad ones.
    """
    taken, rules = np.zeros(len(RATIOS), int), []

    def rejected(documents: tuple[np.ndarray, np.ndarray], rule: np.ndarray) -> int:
        levels, counts = documents
        return int(counts[(levels < rule).any(1)].sum())

    def tightened(ratio: int, cuts: int) -> np.ndarray:
        return np.where(np.arange(len(RATIOS)) == ratio, cuts, taken)

    while open_ratios := [r for r in range(len(RATIOS)) if taken[r] < len(CUTOFFS)]:
        best = min(
            open_ratios,
            key=lambda r: (rejected(good, tightened(r, taken[r] + 1)), -rejected(bad, tightened(r, len(CUTOFFS))), taken[r]),
        )
        taken = tightened(best, taken[best] + 1)
        rules.append(taken)
    return np.array(rules)


def choose_cutoffs(labelled: DataFrame, stratum: str, max_loss: float = 0.01, error: float = 0.05) -> dict[tuple[str, str], float]:
    """The strictest certified cut-offs per (stratum, ratio), from measured documents with their ``quality``.

    Only counts per stratum and combination of passed cut-offs reach the driver.
    A null stratum gets no cut-off.
    """
    # A ratio's level is the number of cut-offs it stays within; documents that fixed rules reject are not lost to a cut-off.
    levels = [
        F.when(_base_failed(), len(CUTOFFS)).otherwise(sum(F.when(F.expr(sql) <= cut, 1).otherwise(0) for cut in CUTOFFS)).alias(name)
        for name, sql in RATIOS.items()
    ]
    part = F.when(F.col("quality") == 0, "bad").when(F.pmod(F.xxhash64("doc_id", F.lit("order")), F.lit(ORDER_SHARE)) == 0, "order").otherwise("test")
    placed = labelled.where(F.col(stratum).isNotNull()).select(F.col(stratum).alias("stratum"), part.alias("part"), *levels)
    rows = placed.groupBy("stratum", "part", *RATIOS).count().collect()

    def documents(part: str, value: object = None) -> tuple[np.ndarray, np.ndarray]:
        chosen = [r for r in rows if r["part"] == part and value in (None, r["stratum"])]
        return np.array([[r[name] for name in RATIOS] for r in chosen], int).reshape(-1, len(RATIOS)), np.array([r["count"] for r in chosen], int)

    rules = _order_rules(documents("order"), documents("bad"))
    strata = sorted({r["stratum"] for r in rows if r["part"] == "test"})
    level = error / (len(strata) + 1)

    def losses(value: object = None) -> tuple[list[int], int]:
        levels, counts = documents("test", value)
        return [int(counts[(levels < rule).any(1)].sum()) for rule in rules], int(counts.sum())

    def passed(lost: list[int], trials: int) -> int:
        return next((i for i, n in enumerate(lost) if binomial_tail(n, trials, max_loss) > level), len(lost))

    pooled, chosen = passed(*losses()), {}
    for value in strata:
        lost, trials = losses(value)
        if binomial_tail(0, trials, max_loss) > level:
            certified = min(pooled, next((i for i, n in enumerate(lost) if n > max_loss * trials), len(lost)))
        else:
            certified = passed(lost, trials)
        if certified:
            chosen |= {(value, name): CUTOFFS[cuts - 1] for name, cuts in zip(RATIOS, rules[certified - 1], strict=True) if cuts}
    return chosen


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_loss: float = 0.01,
    error: float = 0.05,
) -> DataFrame:
    """Counts and a verdict for every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is ignored,
    and a document with conflicting labels counts as bad).  Documents of a null
    or unlabelled stratum are judged by the fixed rules alone.  An empty table
    gives an empty result; repeated rows are judged alike.
    """
    measured = stored(measure_texts(docs, keep=[stratum]), "text-measures")
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality is not null")
    cutoffs = choose_cutoffs(measured.join(known, "doc_id"), stratum, max_loss, error)
    broken = [
        F.when((F.col(stratum) == value) & (F.expr(RATIOS[name]) > cut), F.lit(name))
        for (value, name), cut in sorted(cutoffs.items())
    ]
    judged = measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        _base_failed().alias("base_failed"),
        F.array_compact(F.array(*broken, F.lit(None).cast("string"))).alias("broken_rules"),
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
