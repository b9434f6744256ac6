"""Language of whole texts and of the spans inside mixed-language texts.

Each language is a table of log-probabilities of byte trigrams, learned from
labelled texts.  The script of a word (Latin, Cyrillic, Han, ...) leaves only
the languages that are written in it.  A Viterbi pass over the word scores,
with a penalty for each change of language, then labels every word, so that a
few odd words do not break a span but a foreign passage gets its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.texts import bounded_sample, held_out, lists, text_function

BUCKETS = 1 << 16  # trigrams are hashed into so many columns
TRAINING_DOCUMENTS = 20_000  # bound on the labelled documents that a model learns from
SWITCH = 12.0  # log-odds that a change of language must win
UNDETERMINED = "und"

# First UTF-8 byte of a letter, and the scripts that it begins.
_SCRIPTS = [(0x00, 0xCD, "Latin"), (0xCE, 0xCF, "Greek"), (0xD0, 0xD4, "Cyrillic"), (0xD5, 0xD5, "Armenian"),
            (0xD6, 0xD7, "Hebrew"), (0xD8, 0xDF, "Arabic"), (0xE0, 0xE0, "South Asian"), (0xE1, 0xE2, "other"),
            (0xE3, 0xE3, "Kana"), (0xE4, 0xE9, "Han"), (0xEA, 0xED, "Hangul"), (0xEE, 0xFF, "other")]
SCRIPT_OF = np.zeros(256, np.int8)
for _low, _high, _name in _SCRIPTS:
    SCRIPT_OF[_low : _high + 1] = sorted({s[2] for s in _SCRIPTS}).index(_name)
N_SCRIPTS = len({s[2] for s in _SCRIPTS})

_IS_WORD = np.zeros(256, bool)
_IS_WORD[ord("a") : ord("z") + 1] = True
_IS_WORD[0x80:] = True


@dataclass(frozen=True)
class Words:
    """The words of a slice of texts: where they lie in its bytes, and whose they are."""

    buckets: np.ndarray  # trigram bucket that ends at each byte of the slice
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    scripts: np.ndarray
    base: np.ndarray  # first byte of each text
    data: np.ndarray


def words_of(texts: pa.Array) -> Words:
    """Runs of letters in lower case.  Non-ASCII marks count as letters."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    joined = pc.binary_join(pa.array([texts.cast(pa.string())], pa.list_(pa.string())), " ")[0].as_py() or ""
    data = np.frombuffer(b" " + joined.encode() + b" ", np.uint8)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    base = 1 + np.cumsum(sizes + 1) - sizes - 1
    inside = _IS_WORD[data]
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = change[::2], change[1::2]
    shaped = np.where(inside, data, 32).astype(np.uint32)
    code = shaped.copy()
    code[1:] |= shaped[:-1] << np.uint32(8)
    code[2:] |= shaped[:-2] << np.uint32(16)
    buckets = (code * np.uint32(2654435761)) >> np.uint32(16)
    return Words(buckets, starts, ends, np.searchsorted(base, starts, "right") - 1, SCRIPT_OF[data[starts]], base, data)


@dataclass(frozen=True)
class LanguageModel:
    """What was learned: names, trigram log-probabilities and the scripts each language is written in."""

    names: list[str]
    scores: np.ndarray  # (languages, BUCKETS)
    written: np.ndarray  # (scripts, languages): 0, or a penalty that rules a language out


def _trigram_counts(texts: pa.Array) -> pa.Array:
    """Trigram buckets and scripts of all words of each text, as numbers below BUCKETS + N_SCRIPTS."""
    found = words_of(texts)
    inside = np.zeros(len(found.data) + 1, np.int32)
    np.add.at(inside, found.starts, 1)
    np.add.at(inside, found.ends + 1, -1)
    at = np.flatnonzero(np.cumsum(inside[:-1]))
    owner = np.searchsorted(found.base, at, "right") - 1
    values = np.concatenate([found.buckets[at].astype(np.int64), BUCKETS + found.scripts.astype(np.int64)])
    owners = np.concatenate([owner, found.text])
    order = np.argsort(owners, kind="stable")
    return lists(values[order].astype(np.int32), np.bincount(owners, minlength=len(texts)))


def learn_languages(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``, at most about ``max_documents`` of them.

    Copies of a text are chosen one by one, by their ids.
    The table that reaches the Spark driver has at most ``BUCKETS`` rows per
    language.  Without any labelled text the model has no language.
    """
    known = labelled.where("text is not null and lang is not null")
    sample = bounded_sample(known, F.struct("doc_id", "text"), max_documents)
    features = text_function(_trigram_counts, "array<int>")
    counts = (
        sample.select("lang", F.explode(features("text")).alias("feature"))
        .groupBy("lang", "feature").count().toPandas()
    )
    names = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + N_SCRIPTS, len(names)))
    table[counts["feature"].to_numpy(int), [names.index(x) for x in counts["lang"]]] = counts["count"]
    grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    scores = np.log(grams / grams.sum(axis=0)) if names else grams
    common = scripts >= 0.01 * scripts.sum(axis=0)
    written = np.where(common | ~common.any(axis=1, keepdims=True), 0.0, -1e6)
    return LanguageModel(names, np.ascontiguousarray(scores.T, np.float32), written.astype(np.float32))


def best_labels(scores: np.ndarray, lengths: np.ndarray, switch: float) -> np.ndarray:
    """Viterbi labels of the words of several texts, all texts side by side.

    ``scores`` has a row per word and a column per label, text after text;
    ``lengths`` are the texts' word counts.  Each change of label costs
    ``switch``.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    best = np.zeros((len(lengths), scores.shape[1]), np.float32)
    came = np.zeros(scores.shape, np.int16)
    for step, n in enumerate(active):
        now, rows = best[:n], starts[:n] + step
        top = now.argmax(axis=1)
        change = now[np.arange(n), top] - switch
        stay = now >= change[:, None]
        came[rows] = np.where(stay, -1, top[:, None])
        best[:n] = np.where(stay, now, change[:, None]) + scores[rows]
    labels = np.zeros(len(scores), np.int16)
    state = best.argmax(axis=1).astype(np.int16)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        rows = starts[:n] + step
        labels[rows] = state[:n]
        back = came[rows, state[:n]]
        state[:n] = np.where(back < 0, state[:n], back)
    return labels


LABELS = "struct<lang:string,score:double,spans:array<struct<lang:string,start:long,end:long>>>"


def language_labeler(model: LanguageModel, switch: float = SWITCH):
    """A Spark function of a text column: main language, its share of the letters, and the spans.

    Spans give a language and its first and last character (end exclusive).  A
    null text or one without letters is ``und`` with score 0 and no span.
    """

    def label(texts: pa.Array) -> pa.Array:
        found = words_of(texts)
        n_words = np.bincount(found.text, minlength=len(texts))
        letters = found.ends - found.starts
        if model.names and len(found.starts):
            edges = np.column_stack([found.starts, found.ends + 1]).ravel()
            scores = np.column_stack([
                np.add.reduceat(np.append(column[found.buckets], np.float32(0)), edges)[::2] for column in model.scores
            ])
            picked = best_labels(scores + model.written[found.scripts], n_words, switch)
        else:
            picked = np.zeros(len(found.starts), np.int16)
        first = np.cumsum(n_words) - n_words
        characters = np.cumsum((found.data & 0xC0) != 0x80)
        rows = []
        for i, text in enumerate(texts):
            words = slice(first[i], first[i] + n_words[i])
            shares = np.bincount(picked[words], letters[words], len(model.names) or 1)
            if not model.names or not n_words[i] or not any(c.isalpha() for c in text.as_py()):
                rows.append({"lang": UNDETERMINED, "score": 0.0, "spans": []})
                continue
            turn = np.flatnonzero(np.diff(picked[words], prepend=-1)) + first[i]
            last = np.append(turn[1:], first[i] + n_words[i]) - 1
            zero = characters[found.base[i]]
            spans = [
                {"lang": model.names[picked[a]], "start": int(characters[found.starts[a]] - zero),
                 "end": int(characters[found.ends[b] - 1] - zero) + 1}
                for a, b in zip(turn, last)
            ]
            top = int(shares.argmax())
            rows.append({"lang": model.names[top], "score": float(shares[top] / shares.sum()), "spans": spans})
        span = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))]))

    return text_function(label, LABELS)


def identify_languages(docs: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Predict the language of every document, learning from four fifths of the labelled ones.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``lang`` is only learned
    from, and never on the fifth of the documents that ``held_out`` marks.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out``,
    ``lang_pred`` (``und`` for a null text or one without letters), ``score``
    (the share of the letters in that language) and ``spans``.
    """
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"), max_documents)
    label = language_labeler(model)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), label("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans"
    )
