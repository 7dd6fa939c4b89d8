"""Language identification, whole words first.

A word seen in training scores by its log frequency in each language. An
unseen word falls back to its four-letter sequences, then three, two and one,
taking the longest length of which training has seen any.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import SYMBOLS, as_long, find_words, hash_words, mix, rows_of, separator_table, text_parts

SAMPLE_DOCS = 1_500
LONGEST_GRAM = 4
UNKNOWN = "und"
_LETTERS = separator_table(SYMBOLS + list(range(0x30, 0x3A)))


class LanguageModel(NamedTuple):
    """Log frequencies per language of words (level 0) and letter sequences (level = length)."""

    languages: list[str]
    keys: np.ndarray
    scores: np.ndarray


def _lower(batch: pa.RecordBatch) -> pa.RecordBatch:
    at = batch.schema.get_field_index("text")
    return batch.set_column(at, "text", pc.utf8_lower(batch.column(at)))


def _grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the letter sequences of some words, and each one's word."""
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    edges = np.append(chars, len(data))
    first, last = np.searchsorted(chars, starts), np.searchsorted(chars, ends)
    count = np.maximum(0, last - first - length + 1)
    owner = np.repeat(np.arange(len(starts)), count)
    at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    return mix(hash_words(data, edges[at], edges[at + length]) + np.uint64(length)), owner


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, level, key, count) of words and letter sequences."""
    for batch in batches:
        for part, data, offsets in text_parts(_lower(batch)):
            starts, ends = find_words(data, offsets, _LETTERS)
            langs = part.column("lang").dictionary_encode()
            names, codes = langs.dictionary, np.asarray(langs.indices)
            row = np.searchsorted(rows_of(starts, offsets), np.arange(len(starts)), "right") - 1
            for code, name in enumerate(names.to_pylist()):
                own = np.flatnonzero(codes[row] == code)
                words, first, count = np.unique(hash_words(data, starts[own], ends[own]), return_index=True, return_counts=True)
                for level in range(LONGEST_GRAM + 1):
                    if level:
                        grams, owner = _grams(data, starts[own[first]], ends[own[first]], level)
                        keys, number = np.unique(grams, return_inverse=True)
                        times = np.bincount(number, count[owner], len(keys)).astype(np.int64)
                    else:
                        keys, times = words, count
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys), pa.string()), pa.array(np.full(len(keys), level, np.int32)), as_long(keys), pa.array(times)],
                                                     ["lang", "level", "key", "count"])


def train_language_model(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from rows with a text and a ``lang``.

    About ``sample_docs`` documents of each language are used, chosen by a
    hash of the text. The model has every word and sequence of these, so the
    sample bounds what is sent to the executors.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    size = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(size)
    if not languages:
        return LanguageModel([], np.zeros(0, np.uint64), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample_docs / size[lang]))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    counts = sample.mapInArrow(_count, "lang string, level int, key long, count long").groupBy("level", "key", "lang").agg(F.sum("count").alias("count"))
    wide = counts.groupBy("level", "key").agg(*[F.sum(F.when(F.col("lang") == lang, F.col("count")).otherwise(0)).alias(f"c{k}") for k, lang in enumerate(languages)])
    table = wide.toArrow()
    keys, level = np.asarray(table["key"]).view(np.uint64), np.asarray(table["level"])
    found = np.stack([np.asarray(table[f"c{k}"]) for k in range(len(languages))], 1) + 0.5
    scores = np.zeros(found.shape)
    for k in range(LONGEST_GRAM + 1):
        scores[level == k] = np.log(found[level == k] / found[level == k].sum(0))
    order = np.argsort(keys)
    return LanguageModel(languages, keys[order], scores[order].astype(np.float32))


def _find(model: LanguageModel, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
    return at, model.keys[at] == keys


def _word_scores(model: LanguageModel, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Log frequency of each word per language; zeros where nothing in it is known."""
    at, known = _find(model, keys)
    scores = np.where(known[:, None], model.scores[at], 0.0)
    left = np.flatnonzero(~known)
    for length in range(LONGEST_GRAM, 0, -1):
        if not len(left):
            break
        grams, owner = _grams(data, starts[left], ends[left], length)
        at, known = _find(model, grams)
        owner, at = owner[known], at[known]
        count = np.bincount(owner, minlength=len(left))
        for k in range(len(model.languages)):
            sums = np.bincount(owner, model.scores[at, k], len(left))
            scores[left, k] = sums / np.maximum(count, 1)
        left = left[count == 0]
    return scores


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_parts(_lower(batch)):
            starts, ends = find_words(data, offsets, _LETTERS)
            bounds = rows_of(starts, offsets)
            total = np.zeros((len(part), len(model.languages)))
            if len(starts) and len(model.keys):
                keys, first, number = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
                running = np.concatenate((np.zeros((1, total.shape[1])), np.cumsum(_word_scores(model, data, starts[first], ends[first], keys)[number], 0)))
                total = running[bounds[1:]] - running[bounds[:-1]]
            ascii_letters = np.concatenate(([0], np.cumsum((data >= ord("a")) & (data <= ord("z")))))
            lettered = ascii_letters[offsets[1:]] > ascii_letters[offsets[:-1]]
            texts = part.column("text")
            for row in np.flatnonzero(~lettered):
                lettered[row] = any(map(str.isalpha, texts[int(row)].as_py() or ""))
            names, sure = [UNKNOWN] * len(part), np.zeros(len(part))
            if model.languages:
                best = total.argmax(1)
                odds = np.exp(total - total.max(1, keepdims=True))
                sure = np.where(lettered, 1 / odds.sum(1), 0.0)
                names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), lettered.tolist())]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(names), pa.array(sure)], ["row", "lang_pred", "score"])


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text alone.

    Returns ``row`` (all columns of ``docs``), ``lang_pred`` and ``score``, the
    probability of that language under the model. Null texts and texts without
    a letter, or all of them if nothing was learned, get ``und`` and 0. Ties
    go to the first language by name.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").cast("string").alias("text"))
    schema = rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(partial(_predict, model=model), schema)


def keep_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """Drop the rows without a language, or with one less likely than ``least``."""
    kept = predict_language(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least))
    return kept.select("row.*")


def held_out(folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that training leaves out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_language_model(docs.where(~held_out()))
    found = predict_language(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
