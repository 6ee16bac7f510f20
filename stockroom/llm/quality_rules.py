"""Quality rules in plain columns: statistics of whole texts, and a learned list of decisions over them.

The decisions are learned by sequential covering. A rule grows threshold by threshold while that
sets poor texts apart from good ones, is pruned on rows that it hasn't grown on, and takes the poor texts that it
finds out of the search; the next rule looks for the rest. The result is an ordered conditional expression that a
person can read. Spark does all counting; only counts by threshold reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
#: Words in a window that may repeat: two, doubled twice.
WINDOW = 8

#: What the rules compare, by name.
RATIOS = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capitals_share": "n_capitals / greatest(word_chars, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "different_words_share": "n_different_words / greatest(n_words, 1)",
    "repeated_words_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "double(n_dup_lines)",
}


def statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of every whole text, by ``key``. A null text counts as an empty one.

    ``n_words`` (runs without ASCII white space), ``word_chars``, ``n_symbols``, ``n_marks`` (exclamation and question marks), ``n_capitals``,
    ``n_different_words``, ``n_dup_lines`` (lines with a word, equal to an earlier one) and
    ``n_repeat_words`` (words in windows of eight that are found twice or more).
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    split = texts.withColumns(
        {
            "words": F.filter(F.split("text", SPACE), lambda w: w != ""),
            "marks": F.regexp_replace("text", r"[^A-Z!?#*$%&|<>]+", ""),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )

    def count_of(characters: str) -> Column:
        return F.length(F.regexp_replace("marks", f"[^{characters}]+", "")).cast("long")

    counted = split.select(
        "key",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_of("#*$%&|<>").alias("n_symbols"),
        count_of("!?").alias("n_marks"),
        count_of("A-Z").alias("n_capitals"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # A window is known by a hash of its words' hashes: of two words, then of four, then of eight.
    def doubled(column: str, step: int) -> Column:
        return F.transform(column, lambda h, i: F.xxhash64(h, F.get(column, i + step)))

    twos = counted.withColumns(
        {"twos": F.when(F.size("hashes") > WINDOW, doubled("hashes", 1)), "n_different_words": F.size(F.array_distinct("hashes")).cast("long")}
    )
    fours = twos.drop("hashes").withColumn("fours", doubled("twos", 2)).drop("twos")
    eights = fours.withColumn("eights", doubled("fours", 4)).drop("fours")
    windows = eights.withColumn("windows", F.slice("eights", 1, F.size("eights") - (WINDOW - 1))).drop("eights")
    # Only texts with a repeated window go on: in order of hash, equal windows are neighbours.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    in_order = windows.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)).drop("windows")
    again = F.filter("ordered", lambda w, i: (w["hash"] == F.get("ordered", i - 1)["hash"]) | (w["hash"] == F.get("ordered", i + 1)["hash"]))
    starts = in_order.withColumn("starts", F.sort_array(F.transform(again, lambda w: w["place"]))).drop("ordered")
    # A window adds the words up to the next repeated one's start.
    new_words = F.transform("starts", lambda at, i: F.least(F.lit(WINDOW), F.get("starts", i + 1) - at))
    covered = F.aggregate(new_words, F.lit(0), lambda total, n: total + n)
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts").withColumnRenamed("key", key)


@dataclass(frozen=True)
class Condition:
    ratio: str
    sign: str
    value: float

    def __str__(self) -> str:
        return f"{RATIOS[self.ratio]} {self.sign} {self.value!r}D"


Rule = tuple[Condition, ...]


def decide(rules: list[Rule]) -> Column:
    """The ordered list as one conditional expression over the statistics: false for what a rule finds, else true."""
    found = F
    for rule in rules:
        found = found.when(F.expr(" AND ".join(map(str, rule))), F.lit(False))
    return found.otherwise(F.lit(True)) if rules else F.lit(True)


def learn(stats: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", most_rules: int = 8, most_conditions: int = 3, precision: float = 0.95) -> list[Rule]:
    """Rules that find the texts of label 0. ``labels`` may repeat a key; rows without a label of 0 or 1 are left out.

    A rule stays if, on the third of the rows kept for pruning, at least ``precision`` of what it finds is poor.
    """
    marks = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("of")).agg((F.min(label) == 0).alias("poor"))
    ratios = [F.expr(e).alias(name) for name, e in RATIOS.items()]
    rows = stats.join(marks, F.col(key) == F.col("of")).select(*ratios, "poor", (F.pmod(F.xxhash64(key, F.lit("prune")), F.lit(3)) == 0).alias("pruning"))
    rows = materialize(rows)
    shares = [k / 32 for k in range(1, 32)] + [0.0, 0.002, 0.01, 0.99, 0.998, 1.0]
    cuts_by = rows.groupBy("poor").agg(*(F.percentile_approx(name, shares, 1000).alias(name) for name in RATIOS)).collect()
    # Thresholds stand half-way between values, so that a rule keeps its distance from the texts on either side.
    values = {name: sorted({v for row in cuts_by for v in row[name]}) for name in RATIOS}
    cuts = {name: [(a + b) / 2 for a, b in zip(v, v[1:])] for name, v in values.items()}

    def place(name: str) -> Column:
        """How many cuts a row's value is above."""
        return F.size(F.filter(F.array(*map(F.lit, cuts[name] or [0.0])), lambda cut: cut < F.col(name)))

    rows = materialize(rows.select(F.array(*map(place, RATIOS)).alias("places"), "poor", "pruning"))

    def holds(rule: list[tuple[int, str, int]]) -> Column:
        """``place <= cut`` says that a value is at most the cut of that number."""
        found = F.lit(True)
        for k, sign, cut in rule:
            found &= F.col("places")[k] <= cut if sign == "<=" else F.col("places")[k] > cut
        return found

    rules: list[Rule] = []
    left = rows
    names = list(RATIOS)
    while cuts_by and len(rules) < most_rules:
        rule = grown(left.where("NOT pruning"), holds, most_conditions)
        prefixes = [rule[: k + 1] for k in range(len(rule))]
        counts = [F.count_if(holds(p) & (F.col("poor") == poor)) for p in prefixes for poor in (True, False)]
        found = left.where("pruning").agg(*counts).first() if rule else ()
        # The shortest start of the rule that does best.
        worth = [(poor / (poor + good) if poor + good else 0, -k) for k, (poor, good) in enumerate(zip(found[::2], found[1::2]))]
        if not worth or max(worth)[0] < precision:
            break
        rule = prefixes[-max(worth)[1]]
        rules.append(tuple(Condition(names[k], sign, cuts[names[k]][cut]) for k, sign, cut in rule))
        left = left.where(~holds(rule))
    return rules


def grown(rows: DataFrame, holds, most: int) -> list[tuple[int, str, int]]:
    """Add the threshold that sets most poor texts apart, until no good one is left in or nothing helps."""
    rule: list[tuple[int, str, int]] = []
    for _ in range(most):
        each = rows.where(holds(rule)).select("poor", F.posexplode("places").alias("ratio", "place"))
        counts = each.groupBy("ratio", "place").agg(F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good")).collect()
        poor, good = (sum(c[x] for c in counts if c["ratio"] == 0) for x in ("poor", "good"))
        if not poor or not good:
            break
        best = (0.0, None)
        for k in {c["ratio"] for c in counts}:
            below_poor = below_good = 0
            for c in sorted((c for c in counts if c["ratio"] == k), key=lambda c: c["place"])[:-1]:
                below_poor, below_good = below_poor + c["poor"], below_good + c["good"]
                for sign, p, g in (("<=", below_poor, below_good), (">", poor - below_poor, good - below_good)):
                    # Poor texts kept, times how much purer the rest has become.
                    best = max(best, (p * ((p / (p + g) if p else 0) - poor / (poor + good)), (k, sign, c["place"])), key=lambda b: b[0])
        if best[1] is None:
            break
        rule.append(best[1])
    return rule
