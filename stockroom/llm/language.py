"""Language of texts, word by word: a linear-chain conditional random field.

Each word is described by its affixes, its letter trigrams, the word itself, and the languages in whose
lexicon it stands. The model weighs these for every language, and weighs each change of language from
one word to the next. Forward-backward then gives every word's probabilities in the light of the whole
text, so words of another language inside a text keep their own label. A text's language is the one that
most of its words are expected to be in.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W\d_]+")
#: Hashed features; words that a worker remembers, and characters that it looks at together, with up to 64 and 4 languages.
SIZE, REMEMBERED, TOGETHER = 1 << 17, 1 << 18, 1 << 22
#: Texts of each language to learn from, at least, where there are so many.
FEWEST = 20
#: What texts without a letter are.
UNDETERMINED = "und"


@dataclass
class Model:
    """Learned weights: of features by language, and of changes between languages."""

    languages: list[str]
    lexicon: dict[str, list[int]]
    weights: np.ndarray
    changes: np.ndarray
    places: dict[str, int] = field(default_factory=dict)
    known: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"places": {}, "known": None}

    def word_scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A row of ``known`` for each word (-1 if it has no letter), and ``known``: weights by language, greatest 1."""
        if self.known is None or len(self.places) > REMEMBERED * 64 // max(64, len(self.languages)):
            self.places, self.known = {}, np.ones((0, len(self.languages)), np.float32)
        if new := [w for w in dict.fromkeys(words) if w not in self.places]:
            letters = [w for w in new if w.isalpha() or any(map(str.isalpha, w))]
            self.places.update(dict.fromkeys(new, -1))
            self.places.update(zip(letters, range(len(self.known), len(self.known) + len(letters))))
            for at in range(0, len(letters), 20_000):
                part = letters[at : at + 20_000]
                scores = summed(self.weights, *features(part, self.lexicon), len(part))
                self.known = np.concatenate([self.known, scores.astype(np.float32)])
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words)), self.known


def features(words: list[str], lexicon: dict[str, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words, and the word that each belongs to. The first places are the lexicons' own."""
    letters = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.cumsum([len(w) + 2 for w in words])
    starts = np.append(0, ends[:-1])

    def run(at: np.ndarray, length: int) -> np.ndarray:
        """The place of ``length`` letters from each position on."""
        mixed = np.full(len(at), length, np.uint64)
        for k in range(length):
            mixed = (mixed ^ letters[at + k]) * np.uint64(0x9E3779B97F4A7C15)
        return 64 + (mixed >> np.uint64(40)).astype(np.int64) % (SIZE - 64)

    long = np.flatnonzero(ends - starts >= 4)
    inner = np.arange(len(letters) - 2)
    owner = np.repeat(np.arange(len(words)), ends - starts)
    inner = inner[owner[inner] == owner[inner + 2]]
    whole = np.array([64 + crc32(w.encode()) % (SIZE - 64) for w in words], np.int64)
    listed = [(place, k) for k, w in enumerate(words) for place in lexicon.get(w, ())]
    by_lexicon = np.array(listed, np.int64).reshape(-1, 2)
    found = [run(inner, 3), run(starts[long], 4), run(ends[long] - 4, 4), whole, by_lexicon[:, 0]]
    return np.concatenate(found), np.concatenate([owner[inner], long, long, np.arange(len(words)), by_lexicon[:, 1]])


def summed(weights: np.ndarray, found: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Each word's weights by language, summed over its features and scaled so that the greatest is 1."""
    scores = np.stack([np.bincount(owner, weights[found, k], n) for k in range(weights.shape[1])], axis=1)
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def marginals(scores: np.ndarray, lengths: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Forward-backward over many texts at once: every word's probability of each language.

    ``scores``: positive weights of the words of all texts end to end; ``changes``: positive weights of
    going from one language to another. All texts take a step together, so the steps are the longest text's words.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    forward, backward = np.array(scores, np.float64), np.ones(scores.shape)
    for t, n in enumerate(active):
        at = starts[:n] + t
        now = forward[at] if t == 0 else forward[at] * (forward[at - 1] @ changes)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        at = starts[: active[t + 1]] + t
        now = (backward[at + 1] * scores[at + 1]) @ changes.T
        backward[at] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def fit(texts: list[str], labels: list[str], span: int = 24, rounds: int = 4, seed: int = 3) -> Model:
    """Learn a model from texts of one language each.

    Sequences for training are put together from spans of words of different texts, so that the model sees
    changes of language as well as long stretches without one.
    """
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    split = [WORDS.findall(t.lower()) for t in texts]
    counts = {lang: Counter() for lang in languages}
    for words, label in zip(split, labels):
        counts[label].update(words)
    lexicon: dict[str, list[int]] = {}
    for k, lang in enumerate(languages):
        # Lexicons beyond the first places share the hashed ones.
        place = k if k < 64 else 64 + crc32(f"lexicon {lang}".encode()) % (SIZE - 64)
        for word, _ in counts[lang].most_common(500):
            lexicon.setdefault(word, []).append(place)
    spans = [(words[k : k + span], languages.index(label)) for words, label in zip(split, labels) for k in range(0, len(words), span)]
    model = Model(languages, lexicon, np.zeros((SIZE, len(languages))), np.zeros((len(languages), len(languages))))
    steps, change_steps = np.full(SIZE, 1e-6), 1e-6
    for _ in range(rounds):
        # A sequence is one to four spans, of any languages.
        shuffled = random.permutation(len(spans))
        for batch in np.array_split(shuffled, len(spans) // 256 + 1):
            cuts = np.flatnonzero(random.random(len(batch)) < 0.4)
            words = [w for s in batch for w in spans[s][0]]
            if not words:
                continue
            truth = np.repeat([spans[s][1] for s in batch], [len(spans[s][0]) for s in batch])
            lengths = np.array([sum(len(spans[s][0]) for s in g) for g in np.split(batch, cuts)])
            lengths = lengths[lengths > 0]
            kinds = list(dict.fromkeys(words))
            place = dict(zip(kinds, range(len(kinds))))
            of = np.array([place[w] for w in words])
            found, owner = features(kinds, lexicon)
            scores = summed(model.weights, found, owner, len(kinds))[of]
            changes = np.exp(model.changes)
            chance = marginals(scores, lengths, changes)
            error = -chance
            error[np.arange(len(truth)), truth] += 1
            by_kind = np.zeros((len(kinds), len(languages)))
            np.add.at(by_kind, of, error)
            touched, at = np.unique(found, return_inverse=True)
            slope = np.stack([np.bincount(at, e[owner]) for e in by_kind.T], axis=1)
            steps[touched] += (slope**2).sum(axis=1)
            model.weights[touched] += 0.5 * slope / np.sqrt(steps[touched])[:, None] - 1e-4 * model.weights[touched]
            # Changes: those seen less those expected, by the probabilities of neighbouring words.
            inner = np.setdiff1d(np.arange(1, len(words)), np.cumsum(lengths))
            before, after = chance[inner - 1], chance[inner]
            total = ((before @ changes) * after).sum(axis=1, keepdims=True)
            expected = changes * ((before / total).T @ after)
            seen = np.zeros_like(expected)
            np.add.at(seen, (truth[inner - 1], truth[inner]), 1)
            change_steps += ((seen - expected) ** 2).sum()
            model.changes += 0.5 * (seen - expected) / np.sqrt(change_steps)
    model.weights = model.weights.astype(np.float32)
    return model


def learn(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", texts: int = 2000, words: int = 200) -> Model:
    """Learn every language that labels the rows of ``docs``, from a sample of them.

    About ``texts`` rows are taken, the same number of each language as far as there are so many, and up to
    ``words`` words from the middle of each: so what reaches the driver is bounded. With many languages it is more rows, about
    ``FEWEST`` of each. Rows are chosen by a hash of their key and text. The model takes half a megabyte for each language.
    Without any label, the model knows no language: all texts with a letter are ``und`` with score 1.
    """
    labelled = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    labelled = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label"))
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not counts:
        return Model([UNDETERMINED], {}, np.zeros((SIZE, 1), np.float32), np.zeros((1, 1)))
    each = max(texts / len(counts), FEWEST)
    rate = F.element_at(F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, each / n))), F.col("label"))
    chosen = labelled.where(F.pmod(F.xxhash64("key", F.lit("sample"), "text"), F.lit(1 << 20)) < rate * (1 << 20))
    split = F.split("text", r"\s+")
    middle = F.slice(split, F.greatest(F.lit(1), ((F.size(split) - words) / 2).cast("int")), words)
    rows = chosen.select("key", F.array_join(middle, " ").alias("text"), "label").orderBy("key", "text").limit(int(2 * each * len(counts))).collect()
    return fit([r["text"] for r in rows], [r["label"] for r in rows])


def word_chances(texts: list[str | None], model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all texts end to end: every word's place among its text's words, its probabilities, and each text's number of words with a letter."""
    split = [WORDS.findall(t.lower()) if t else [] for t in texts]
    at, known = model.word_scores([w for words in split for w in words])
    owner = np.repeat(np.arange(len(split)), [len(words) for words in split])[at >= 0]
    lengths = np.bincount(owner, minlength=len(split))
    return owner, marginals(known[at[at >= 0]], lengths, np.exp(model.changes)), lengths


def identify(text: Column, model: Model) -> Column:
    """Each whole text's language: a struct of ``lang`` and ``score``, its share of the words by the model's expectation.

    Null texts and texts without a letter are ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def found(texts: pa.Array) -> pa.Array:
        lang, score = [], []
        for part in portions(texts, TOGETHER * 4 // max(4, len(model.languages))):
            owner, chances, lengths = word_chances(part, model)
            shares = np.zeros((len(part), len(model.languages)))
            np.add.at(shares, owner, chances)
            shares /= np.maximum(lengths, 1)[:, None]
            lang += [model.languages[k] if n else UNDETERMINED for k, n in zip(shares.argmax(axis=1), lengths)]
            score += np.minimum(shares.max(axis=1), 1).tolist()
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return found(text)


def label_words(text: Column, model: Model) -> Column:
    """Stretches of words of one language in each text: ``array<struct<lang, words>>``, for code-switched text."""

    @F.arrow_udf("array<struct<lang: string, words: int>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for part in portions(texts, TOGETHER * 4 // max(4, len(model.languages))):
            owner, chances, lengths = word_chances(part, model)
            for labels in np.split(chances.argmax(axis=1), np.cumsum(lengths)[:-1]):
                ends = np.append(np.flatnonzero(np.diff(labels)) + 1, len(labels)) if len(labels) else np.empty(0, int)
                rows.append([{"lang": model.languages[labels[e - 1]], "words": int(n)} for e, n in zip(ends, np.diff(ends, prepend=0))])
        return pa.array(rows, pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())])))

    return found(text)


def portions(texts: pa.Array, size: int) -> Iterator[list[str | None]]:
    """The texts in groups of about ``size`` characters, to bound what is held at once."""
    group, total = [], 0
    for text in (t.as_py() for t in texts):
        group.append(text)
        total += len(text or "")
        if total >= size:
            yield group
            group, total = [], 0
    if group:
        yield group


def keep_known(docs: DataFrame, model: Model, text: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` without those that have no letter, or no language for at least the share ``least`` of their words.

    A model that was learned without labels can't tell languages apart: then all documents with a letter stay.
    """
    found = identify(F.col(text), model)
    if model.languages == [UNDETERMINED]:
        return docs.where(found["score"] > 0)
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= least))
