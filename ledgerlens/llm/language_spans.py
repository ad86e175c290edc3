"""Language of documents and of the spans within mixed-language text.

Every word is scored for each language by its letter trigrams.  The script of
the word narrows the languages: those that hardly use it are ruled out.  A
Viterbi pass over the words of a document then finds the likeliest sequence
of languages, where each switch costs a fixed penalty, so that single odd
words don't break a span.

The likeliest language can still be a wrong one.  How much less likely a text's
trigrams are than those of its language's training text tells whether it is
in a learned language at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.pieces import text_slices

# First code point of each script's range, in order; letters before 0x370 are Latin.
SCRIPT_STARTS = {
    "Latin": 0x0, "Greek": 0x370, "Cyrillic": 0x400, "Armenian": 0x530, "Hebrew": 0x590,
    "Arabic": 0x600, "Indic": 0x900, "Thai": 0xE00, "Tibetan and Myanmar": 0xF00,
    "Georgian": 0x10A0, "Hangul letters": 0x1100, "Ethiopic and others": 0x1200,
    "Latin and Greek additions": 0x1E00, "Symbols": 0x2000, "Kana": 0x3040, "Han": 0x3400,
    "Hangul": 0xAC00, "Compatibility": 0xD7B0, "Supplementary": 0x10000,
}
_STARTS = np.array(list(SCRIPT_STARTS.values()))

TRIGRAMS = 1 << 16
# Learning reads at most about this many documents of each language.
DOCS_PER_LANGUAGE = 5_000
# What a switch of language costs, in natural log units; a word's own evidence is bounded by it.
SWITCH_PENALTY = 6.0
WORD_LIMIT = 4.0
# A language is ruled out for a script that fewer of its words use.
LEAST_SCRIPT_SHARE = 0.001
UNDETERMINED = "und"
# Share of the letters that the main language of a document worth keeping holds.
LEAST_SHARE = 0.3
# Mean log-likelihoods of few trigrams scatter more; with this many, by the root of 2.
FEW_TRIGRAMS = 100
# Share of the training documents that may fit worse than the limit, and what is allowed beyond it.
MISFIT_SHARE = 0.001
MISFIT_MARGIN = 1.0


def letters(word: str) -> str:
    """The letters of a word in lower case."""
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word)).lower()


def _trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all words, the first one of each word, and the words' scripts."""
    text = "".join(f" {w} " for w in words)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    mixed = (points[:-2] * np.uint64(0x9E3779B97F4A7C15) + points[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
             + points[2:] * np.uint64(0x165667B19E3779F9))
    buckets = (mixed >> np.uint64(48)).astype(np.int64)
    sizes = np.array([len(w) + 2 for w in words])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    # Trigrams that reach into the next word don't count.
    inside = np.ones(len(points), bool)
    inside[ends - 1] = inside[ends - 2] = False
    firsts = np.cumsum(np.append(0, sizes - 2))[:-1]
    scripts = np.searchsorted(_STARTS, points[starts + 1], side="right") - 1
    return buckets[inside[:-2]], firsts, scripts


@dataclass
class LanguageModel:
    """Log-probabilities of trigrams per language, and which scripts each language uses."""

    languages: list[str]
    trigrams: np.ndarray  # bucket x language
    allowed: np.ndarray  # script x language
    typical: np.ndarray  # mean log-probability of a trigram in each language's own training text
    most_misfit: float = np.inf  # what a text in a learned language reaches at most

    def score(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Evidence of each word for each language, bounded, the best language at 0.

        Also returns how far each word's trigrams fall short of each
        language's typical log-probability in total, and their number.
        """
        buckets, firsts, scripts = _trigrams(words)
        scores = np.add.reduceat(self.trigrams[buckets], firsts, axis=0)
        sizes = np.diff(np.append(firsts, len(buckets)))
        short = (sizes[:, None] * self.typical - scores).astype(np.float32)
        allowed = self.allowed[scripts]
        scores = np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, -np.inf)
        return np.maximum(scores - scores.max(axis=1, keepdims=True), -WORD_LIMIT).astype(np.float32), short, sizes


def misfit(short: float, trigrams: int) -> float:
    """How much worse than typical the trigrams of a text fit on average, with allowance for few of them."""
    return short / trigrams / (1 + FEW_TRIGRAMS / trigrams) ** 0.5


def learn_languages(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """A model learnt from ``docs(doc_id, text, lang)``; rows without ``lang`` are ignored.

    Reads a sample of about ``per_language`` documents of each language,
    chosen by a hash of ``doc_id``.  Spark counts the trigrams; the driver
    gets one number per language and bucket.
    """
    labelled = docs.filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((TRIGRAMS, 0)), np.zeros((len(_STARTS), 0), bool), np.zeros(0))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    sample = (labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
              .select(F.col("lang").cast("string"), F.col("text").cast("string")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = [w for w in map(letters, text.split()) if w]
                if words:
                    buckets, _, scripts = _trigrams(words)
                    if lang not in totals:
                        totals[lang] = np.zeros(TRIGRAMS + len(_STARTS), np.int64)
                    totals[lang] += np.bincount(np.append(buckets, TRIGRAMS + scripts), minlength=len(totals[lang]))
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at)), pa.array(at), pa.array(total[at])], ["lang", "bucket", "n"])

    rows = (sample.mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts)
    table = np.zeros((TRIGRAMS + len(_STARTS), len(languages)))
    table[rows["bucket"].to_numpy(int), [languages.index(x) for x in rows["lang"]]] = rows["n"]
    seen, scripts = table[:TRIGRAMS], table[TRIGRAMS:]
    totals = seen.sum(axis=0)
    likely = np.log((seen + 0.5) / (totals + 0.5 * TRIGRAMS))
    typical = (seen * likely).sum(axis=0) / np.maximum(1, totals)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How each training document fits what the others of its language teach."""
        for batch in batches:
            found = []
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = [w for w in map(letters, text.split()) if w]
                if words:
                    at = languages.index(lang)
                    buckets, times = np.unique(_trigrams(words)[0], return_counts=True)
                    n = int(times.sum())
                    others = np.log((seen[buckets, at] - times + 0.5) / (totals[at] - n + 0.5 * TRIGRAMS))
                    found.append(misfit(float(n * typical[at] - (times * others).sum()), n))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64())], ["misfit"])

    worst = sample.mapInArrow(fit, "misfit double").agg(F.percentile("misfit", F.lit(1 - MISFIT_SHARE))).first()[0]
    return LanguageModel(languages, likely, scripts > LEAST_SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0)),
                         typical, np.inf if worst is None else worst + MISFIT_MARGIN)


def best_languages(scores: np.ndarray, sizes: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The likeliest language of every word, for several documents at once.

    ``scores`` has the words of all documents in a row, ``sizes`` the number
    of words of each.  Each step takes the next word of every document that
    still has one.
    """
    order = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[order]
    longest = int(sizes.max()) if len(sizes) else 0
    # Documents with more than t words, for every t.
    active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(longest), side="right")
    path = np.zeros(len(scores), np.int16)
    switched = np.zeros(scores.shape, bool)
    came = np.zeros(len(scores), np.int16)
    best = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for t, k in enumerate(active.tolist()):
        at, now = first[:k] + t, best[:k]
        top = now.argmax(axis=1)
        jump = now[np.arange(k), top][:, None] - penalty
        switch = now < jump
        switched[at], came[at] = switch, top
        now = np.where(switch, jump, now) + scores[at]
        best[:k] = now - now.max(axis=1, keepdims=True)
    state = best.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        k = active[t]
        at = first[:k] + t
        path[at] = state[:k]
        state[:k] = np.where(switched[at, state[:k]], came[at], state[:k])
    return path


# Characters of words whose scores a worker remembers.
CACHE_CHARS = 1_000_000


class SpanFinder:
    """Predicts texts with a model, remembering the scores of words it has seen."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self._known, self._chars = model, {}, 0
        self._table = np.zeros((0, len(model.languages)), np.float32)
        self._short = self._table
        self._letters = self._trigrams = np.zeros(0, np.int64)

    def _learn(self, words: set[str]) -> None:
        if self._chars > CACHE_CHARS:
            self._chars = 0
            self._known, self._table, self._short = {}, self._table[:0], self._short[:0]
            self._letters, self._trigrams = self._letters[:0], self._trigrams[:0]
            new = list(words)
        else:
            new = list(words - self._known.keys())
        if new:
            plain = [letters(w) for w in new]
            self._chars += sum(map(len, new))
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            sizes = np.array([len(w) for w in plain])
            # Pieces without letters say nothing.
            scores, short, trigrams = self.model.score([w or "a" for w in plain])
            some = sizes > 0
            self._table = np.concatenate([self._table, np.where(some[:, None], scores, 0)])
            self._short = np.concatenate([self._short, np.where(some[:, None], short, 0)])
            self._letters = np.append(self._letters, sizes)
            self._trigrams = np.append(self._trigrams, np.where(some, trigrams, 0))

    def __call__(self, texts: list[str | None]) -> list[tuple[str, float, list[tuple[int, int, str]], float]]:
        """Main language, its share of the letters, the spans, and the misfit of each text."""
        languages = self.model.languages
        split = [(t or "").split() if languages else [] for t in texts]
        self._learn(set().union(*split))
        counts = np.array([len(w) for w in split], np.int64)
        known = self._known
        words = np.fromiter((known[w] for ws in split for w in ws), np.int64, int(counts.sum()))
        path, sizes, ends = best_languages(self._table[words], counts), self._letters[words], np.cumsum(counts)
        short, trigrams = self._short[words, path], self._trigrams[words]
        out = []
        for end, n in zip(ends.tolist(), counts.tolist()):
            own = path[end - n:end]
            by = np.bincount(own, sizes[end - n:end], len(languages)) if n else np.zeros(1)
            if not by.sum():
                out.append((UNDETERMINED, 0.0, [], 0.0))
                continue
            cuts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), n]
            out.append((languages[int(by.argmax())], float(by.max() / by.sum()),
                        [(a, b - a, languages[own[a]]) for a, b in zip(cuts, cuts[1:])],
                        misfit(float(short[end - n:end].sum(dtype=float)), int(trigrams[end - n:end].sum()))))
        return out


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Main language of each document and the spans of its languages.

    Returns ``(doc_id, lang_pred, score, spans)``.  ``lang_pred`` holds most
    letters, ``score`` is its share of them (0 to 1), and each span has its
    first word, number of words and language.  Text that is NULL or has no
    letter is ``und`` with score 0 and no spans, as is every text if the model
    has learnt nothing.  Other columns are ignored.
    """
    span = pa.struct([("first", pa.int32()), ("words", pa.int32()), ("lang", pa.string())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = SpanFinder(model)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in text_slices(texts, 700_000):
                langs, shares, spans, _ = zip(*find(texts[part]))
                named = [[dict(zip(("first", "words", "lang"), s)) for s in own] for own in spans]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start:part.stop], pa.array(langs, pa.string()),
                     pa.array(shares, pa.float64()), pa.array(named, pa.list_(span))],
                    ["doc_id", "lang_pred", "score", "spans"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        predict, f"doc_id {key}, lang_pred string, score double, "
                 "spans array<struct<first: int, words: int, lang: string>>")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = LEAST_SHARE) -> DataFrame:
    """``docs`` whose main language holds at least ``least`` of their letters; all columns stay.

    Text that is NULL or has no letter goes, and so does text in a script or
    language the model hasn't learnt, or of random letters: its trigrams fit
    worse than those of nearly all training documents.  A model that has learnt nothing
    can't tell, so every document stays.
    """
    if not model.languages:
        return docs
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = SpanFinder(model)
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for part in text_slices(texts, 700_000):
                good = [lang != UNDETERMINED and share >= least and off <= model.most_misfit
                        for lang, share, _, off in find(texts[part])]
                yield batch.slice(part.start, part.stop - part.start).filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
