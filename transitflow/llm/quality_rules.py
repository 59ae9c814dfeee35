"""Quality rules combined by weak supervision.

Each rule looks at one statistic of a text and votes good, bad, or abstains. How often a rule is
right is not assumed: expectation-maximisation estimates it from how the rules agree over all
texts, and each text gets the posterior probability of being good. Only DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.llm.staging import staged

_BLANK = r"[\x20\x09-\x0D]"

_SIGNS = "!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"
_ODD_ENDS = list("!#$%&*+/<=>@[^_`{|~")

#: Chance of a vote for "good" from good and from bad texts, before any text is seen.
_GOOD_PASSES, _BAD_PASSES = 0.98, 0.6

#: Rule: (statistic, good on this side of the first bound, bad beyond the second); it abstains between.
RULES = {
    "few_symbols": ("symbols_per_word", 0.05, 0.3),
    "few_signs": ("sign_share", 0.06, 0.09),
    "plain_words": ("odd_word_share", 0.05, 0.2),
    "few_capitals": ("capital_share", 0.15, 0.4),
    "few_shouts": ("shouts_per_word", 0.05, 0.3),
    "few_repeated_words": ("repeated_share", 0.15, 0.4),
    "few_repeated_lines": ("repeated_lines", 0.2, 0.4),
    "varied_words": ("variety", 0.3, 0.15),
}


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts and shares of each whole text to the rows of `docs`.

    A word is a run of characters other than space and tab to carriage return. `n_repeat_words`
    counts the words inside three-word windows that occur twice or more in the text: the windows
    are sorted by hash and place within the row, so the cost stays near-linear in its length.
    A null text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    step = docs.withColumn("_words", F.filter(F.split(whole, _BLANK + "+"), lambda w: w != ""))
    step = step.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    step = step.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "_windows": F.when(
                F.size("_hashes") >= 3,
                F.slice(
                    F.zip_with(
                        F.zip_with("_hashes", F.slice("_hashes", 2, F.greatest(F.size("_hashes"), F.lit(1))), lambda a, b: F.xxhash64(a, b)),
                        F.slice("_hashes", 3, F.greatest(F.size("_hashes"), F.lit(1))),
                        lambda a, b: F.xxhash64(a, b),
                    ),
                    F.lit(1),
                    F.size("_hashes") - 2,
                ),
            ).otherwise(F.array().cast("array<bigint>")),
        }
    )
    # Only texts in which some window repeats need their windows in order.
    step = step.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    step = step.withColumn(
        "_places",
        F.sort_array(
            F.filter(
                F.transform(
                    "_sorted",
                    lambda x, k: F.when(
                        ((k > 0) & (F.get("_sorted", k - 1)["h"] == x["h"])) | F.coalesce(F.get("_sorted", k + 1)["h"] == x["h"], F.lit(False)), x["i"]
                    ),
                ),
                lambda i: i.isNotNull(),
            )
        ),
    )
    covered = F.aggregate(
        F.zip_with("_places", F.slice("_places", 2, F.greatest(F.size("_places"), F.lit(1))), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    step = step.withColumns(
        {
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(whole) - F.length(F.translate(whole, "#*$%&|<>", ""))).cast("long"),
            "_lines": lines,
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        }
    )
    step = step.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    words = F.greatest(F.col("n_words"), F.lit(1))
    step = step.withColumns(
        {
            "symbols_per_word": F.col("n_symbols") / words,
            "capital_share": 1 - F.length(F.regexp_replace(whole, "[A-Z]+", "")) / F.greatest(F.length(whole), F.lit(1)),
            "repeated_share": F.col("n_repeat_words") / words,
            "repeated_lines": F.col("n_dup_lines") / F.greatest(F.size("_lines"), F.lit(1)),
            "sign_share": (F.length(whole) - F.length(F.translate(whole, _SIGNS, ""))) / F.greatest(F.col("word_chars"), F.lit(1)),
            "odd_word_share": F.size(F.filter("_words", lambda w: F.right(w, F.lit(1)).isin(*_ODD_ENDS))) / words,
            "variety": F.size(F.array_distinct("_hashes")) / words * F.least(F.lit(1.0), F.sqrt(words / 200.0)) + F.greatest(F.lit(0.0), 1 - F.sqrt(words / 200.0)),
            "shouts_per_word": (F.length(whole) - F.length(F.translate(whole, "!", ""))) / words,
        }
    )
    return step.drop("_words", "_hashes", "_windows", "_sorted", "_places", "_lines")


def rule_votes() -> dict[str, Column]:
    """The vote of each rule as a column over `text_measures`: 1 good, 0 bad, null abstains."""
    votes = {}
    for name, (measure, good, bad) in RULES.items():
        value = F.col(measure)
        votes[name] = F.when(value >= good, 1).when(value < bad, 0) if good > bad else F.when(value <= good, 1).when(value > bad, 0)
    return votes


def posterior_quality(voted: DataFrame, rules: list[str], rounds: int = 25, pseudo: float = 5.0) -> DataFrame:
    """Add `quality`, the posterior probability of being good, to rows with a vote per rule.

    Rows are first counted by their votes, so each round of expectation-maximisation reads at most
    3 ** len(rules) rows and returns one. A good text is first taken to pass nearly every rule and a
    bad one to fail some of them, with `pseudo` made-up texts of each kind behind that start, which
    also keeps the two kinds from trading places.
    """
    patterns = staged(voted.groupBy(*rules).agg(F.count(F.lit(1)).alias("texts")), "vote-patterns").coalesce(1).cache()
    prior, good, bad = 0.8, dict.fromkeys(rules, _GOOD_PASSES), dict.fromkeys(rules, _BAD_PASSES)

    def posterior() -> Column:
        odds = F.log(F.lit(prior / (1 - prior)))
        for rule in rules:
            for_good, for_bad = (F.log(F.lit(a / b)) for a, b in ((good[rule], bad[rule]), (1 - good[rule], 1 - bad[rule])))
            odds = odds + F.when(F.col(rule) == 1, for_good).when(F.col(rule) == 0, for_bad).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))

    for _ in range(rounds):
        weighted = patterns.withColumn("_good", posterior() * F.col("texts")).withColumn("_bad", F.col("texts") - F.col("_good"))
        sums = [F.sum("_good").alias("good"), F.sum("_bad").alias("bad")]
        for k, rule in enumerate(rules):
            for side in ("good", "bad"):
                sums += [F.sum(F.when(F.col(rule).isNotNull(), F.col(f"_{side}"))).alias(f"{side}{k}"), F.sum(F.when(F.col(rule) == 1, F.col(f"_{side}"))).alias(f"{side}_up{k}")]
        found = weighted.agg(*sums).first().asDict()
        if not (found["good"] or found["bad"]):
            break
        was = prior
        prior = (found["good"] + 0.8 * pseudo) / (found["good"] + found["bad"] + pseudo)
        for k, rule in enumerate(rules):
            for side, chances, start in (("good", good, _GOOD_PASSES), ("bad", bad, _BAD_PASSES)):
                chances[rule] = ((found[f"{side}_up{k}"] or 0) + start * pseudo) / ((found[f"{side}{k}"] or 0) + pseudo)
        if abs(was - prior) < 1e-5:
            break
    patterns.unpersist()
    return voted.withColumn("quality", posterior())


def judge_measured(measured: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add `base_failed`, `quality` and `kept` to rows with the columns of `text_measures`.

    `base_failed` marks texts under 50 words and texts of which more than half the words repeat; they
    are never kept. All others are kept if their posterior quality reaches `threshold`. Null and
    empty texts fail.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    votes = rule_votes()
    judged = posterior_quality(measured.withColumn("base_failed", failed).withColumns(votes), list(votes)).drop(*votes)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
