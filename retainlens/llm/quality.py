"""Quality rules for documents, kept as a ledger that policies can be applied to later.

Every rule is evaluated once per document. The ledger holds the measurements and one bit
for each failed rule, so that a policy is a bit mask: changing it, or counting what each
rule rejects on its own, never reads the texts again. Only Spark SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlens.llm.tables import spares_input_columns

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Letters of scripts that put no spaces between words: Thai, Lao, Myanmar, Khmer, Tai, kana,
#: Bopomofo and Han.
UNSPACED = (r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u1950-\u19DF\u1A20-\u1AAF\u3005-\u3007"
            r"\u3040-\u312F\u31A0-\u31BF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uA9E0-\uA9FF"
            r"\uAA60-\uAADF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]")

#: Rule name -> failure condition over the measurements; a rule's bit is its position here.
RULES: dict[str, Callable[[], Column]] = {
    "too_few_words": lambda: F.col("n_words") < 50,
    "repeated_phrases": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "many_symbols": lambda: 100 * F.col("n_symbols") > 10 * F.col("n_words"),
    "repeated_lines": lambda: 100 * F.col("n_dup_lines") > 50 * F.col("n_text_lines"),
    "odd_word_length": lambda: ((F.col("word_chars") < 2 * F.col("n_words"))
                                | (F.col("word_chars") > 15 * (F.col("n_words")
                                                               + F.col("_unspaced")))),
}
BASE_RULES = ("too_few_words", "repeated_phrases")

#: Policy version -> the rules that it enforces.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE_RULES,
    "v1": tuple(RULES),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_text_lines", "n_dup_lines", "n_repeat_words")


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur more than once, each word counted once."""

    def positions(windows: Column) -> Column:
        repeated = F.filter(windows, lambda w, i: (
            (w["hash"] == F.get(windows, i - 1)["hash"])
            | (w["hash"] == F.get(windows, i + 1)["hash"])).eqNullSafe(True))
        starts = F.transform(repeated, lambda w: w["at"])
        return F.size(F.array_distinct(F.flatten(F.transform(
            starts, lambda at: F.array(at, at + 1, at + 2)))))

    def count(hashes: Column) -> Column:
        located = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _bind(F.sort_array(located), positions))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return _bind(windows, count)


@spares_input_columns
def rule_ledger(docs: DataFrame) -> DataFrame:
    """The documents with the measurements of ``MEASURES`` and ``failed_rules``, a bit mask.

    A word is a run of characters other than ASCII white space. Lines count if they hold
    a word; ``n_dup_lines`` are those equal to an earlier one. A null or empty text has
    no words and fails ``too_few_words`` only. Input columns named like the added ones are
    replaced. Windows are told apart by 64-bit hashes within one document. For the upper
    bound of ``odd_word_length``, each letter of a script that puts no spaces between words
    counts as a word of its own.
    """
    docs = docs.drop(*MEASURES, "failed_rules")
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "),
                     lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    word_part = _bind(words, lambda w: F.struct(
        F.size(w).alias("n_words"), _repeat_words(w).alias("n_repeat_words")))
    line_part = _bind(lines, lambda x: F.struct(
        F.size(x).alias("n_text_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    measured = (docs.withColumns({"_words": word_part, "_lines": line_part})
                .withColumns({
                    "n_words": F.col("_words.n_words").cast("long"),
                    "word_chars": F.length(_without(text, WHITE_SPACE)).cast("long"),
                    "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
                    "n_text_lines": F.col("_lines.n_text_lines").cast("long"),
                    "n_dup_lines": F.col("_lines.n_dup_lines").cast("long"),
                    "n_repeat_words": F.col("_words.n_repeat_words").cast("long")})
                .drop("_words", "_lines")
                # only long words need the count
                .withColumn("_unspaced", F.when(
                    F.col("word_chars") > 15 * F.col("n_words"),
                    F.length(text) - F.length(F.regexp_replace(text, UNSPACED, ""))).otherwise(0)))
    bits = [F.when(rule(), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failed_rules", sum(bits[1:], bits[0]).cast("long")).drop(
        "_unspaced")


def policy_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def fails(policy: str) -> Column:
    """Whether a ledger row breaks a rule of the named policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) != 0


def ablations(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """For each rule of a policy, how many documents fail it and how many fail it alone.

    ``only_this`` is what dropping the rule would let back in. One pass over the ledger's
    bit masks serves all rules; an empty ledger gives zeros.
    """
    mask = policy_mask(POLICIES[policy])
    failed = F.col("failed_rules").bitwiseAND(F.lit(mask))
    counted = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    bits = [(rule, policy_mask((rule,))) for rule in POLICIES[policy]]
    sums = counted.agg(*[F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).alias(f"{kind}{bit}")
                         for _, bit in bits
                         for kind, test in (("a", F.col("failed").bitwiseAND(F.lit(bit)) != 0),
                                            ("o", F.col("failed") == bit))])
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(f"a{bit}").alias("failed"),
                 F.col(f"o{bit}").alias("only_this")) for rule, bit in bits])))
