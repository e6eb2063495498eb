"""Find documents that contain a benchmark item, verbatim or paraphrased.

Short benchmark excerpts act as queries and are compared with every corpus passage by cosine
similarity in a latent semantic space. Each candidate is then verified against its surrounding
words: the longest common subsequence (LCS) with the item must meet the overlap threshold, meet a
lower threshold with the answer present, or contain a long exact n-gram match.

Similarity search loses accuracy as the benchmark grows, so two exact indexes add the candidates it
misses: one for n-gram matches, and one for windows with enough of an item's IDF weight to be a
paraphrase. The result is therefore the same as checking every passage against every item.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.alignment import lcs_length
from starloom.llm.arrays import run_start_mask
from starloom.llm.corpus import KEY, keyed, stored_result, encode_utf8, join_results
from starloom.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE,
    TERMS,
    Collection,
    fingerprint_words,
    fit_latent_space,
    iter_passage_batches,
)
from starloom.llm.tasks import Rows, batch_by_weight, map_rows
from starloom.llm.word_index import Hits, NgramIndex, WeightIndex
from starloom.operators.reshape import union_by_name
from starloom.sources.scratch import materialize, materialize_observed

SECTION_WORDS = 64

# Weight the benchmark enough to keep its passages distinguishable, regardless of corpus size.
_BENCHMARK_SHARE = 2 / 3
_QUERY_WORDS, _QUERY_STEP = STRIDE, STRIDE // 2
_QUERY_BATCH_SIZE = 1024
_BATCH_BYTES = 1 << 18
_CANDIDATE_BATCH_SIZE = 1 << 16
_LEAST_RANK, _RANK_PER_DOUBLING = 128, 16
_MIN_SHARED_WORDS = 8
_IDF_SHARE = 0.5
_ANSWER_SHARE = 0.75
_LEAK_SCHEMA = (
    "doc_id long, version int, item_id long, overlap double, answered boolean"
)


@dataclass(frozen=True, kw_only=True)
class Thresholds:
    """Thresholds for classifying a match as a leak.

    The fraction of an item's words matched in order must reach `overlap`, or `answered_overlap` if
    the answer is also present. A run of `quoted_words` consecutive words is a leak regardless of
    that fraction.
    """

    overlap: float = 0.7
    answered_overlap: float = 0.5
    quoted_words: int = 13

    @property
    def cosine(self) -> float:
        """Cosine similarity between an excerpt and a passage at the minimum overlap for a leak."""
        min_overlap = min(
            self.overlap, self.answered_overlap, self.quoted_words / _QUERY_WORDS
        )
        return min_overlap * math.sqrt(_QUERY_WORDS / PASSAGE_WORDS)


@stored_result
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: Thresholds = Thresholds(),
    rank: int | None = None,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return one row per document and leaked item, with `KEY`, item_id, overlap and answered.

    `benchmark` has item_id, text and an optional `answer`, which defaults to the last quarter of
    the item. Items longer than `SECTION_WORDS` are matched section by section. Matching ignores
    case and punctuation. Null and empty texts on either side match nothing, and duplicate rows
    count once. The corpus is scanned once per `block_bytes` of fingerprinted benchmark data, which
    bounds the broadcast size. By default, the `rank` of the latent space grows logarithmically
    with the benchmark size to keep false-positive candidates rare.
    """
    sc = docs.sparkSession.sparkContext
    total_bytes = F.sum(
        F.length("words") + F.length("answer") + 2 * PASSAGE_WORDS
    ).alias("bytes")
    count = F.count("*").alias("sections")
    sections, metrics = materialize_observed(
        _split_into_sections(benchmark), total_bytes, count
    )
    corpus = materialize(_fingerprint_documents(docs))
    idf, space = fit_latent_space(
        [
            Collection(corpus.select(F.xxhash64(*KEY), "words"), 1 - _BENCHMARK_SHARE),
            Collection(
                sections.select(F.xxhash64("words"), "words"),
                _BENCHMARK_SHARE,
                signs=16,
            ),
        ],
        rank
        or max(_LEAST_RANK, _RANK_PER_DOUBLING * (metrics.sections or 0).bit_length()),
    )
    n_blocks = math.ceil((metrics.bytes or 1) / block_bytes)
    leak_dfs = []
    for block in range(n_blocks):
        block_df = sections.filter(
            F.pmod(F.xxhash64(*sections.columns), F.lit(n_blocks)) == block
        )
        broadcast = sc.broadcast((list(map(tuple, block_df.collect())), idf, space))
        search = partial(_find_partition_leaks, broadcast, thresholds)
        leak_dfs.append(materialize(map_rows(corpus, search, _LEAK_SCHEMA)))
        broadcast.destroy()
    best = F.max(F.struct("overlap", "answered")).alias("best")
    return (
        union_by_name(leak_dfs)
        .groupBy(*KEY, "item_id")
        .agg(best)
        .select(*KEY, "item_id", "best.*")
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the documents not flagged by `find_leaks`, preserving all columns."""
    return join_results(docs, leaks.select(*KEY), "left_anti").select("doc.*")


def _fingerprint_documents(docs: DataFrame) -> DataFrame:
    def fingerprint(rows: Rows) -> Rows:
        return (
            (doc_id, version, fingerprint_words(text).tobytes())
            for doc_id, version, text in rows
        )

    schema = "doc_id long, version int, words binary"
    return map_rows(keyed(docs, encode_utf8("text")), fingerprint, schema)


def _split_into_sections(benchmark: DataFrame) -> DataFrame:
    def split_items(rows: Rows) -> Rows:
        for item_id, text, answer_text in rows:
            words = fingerprint_words(text)
            answer = fingerprint_words(answer_text)
            if len(words):
                for section in np.array_split(
                    words, math.ceil(len(words) / SECTION_WORDS)
                ):
                    suffix = section[-max(len(section) // 4, 4) :]
                    yield item_id, (
                        answer if len(answer) else suffix
                    ).tobytes(), section.tobytes()

    answer = (
        encode_utf8("answer")
        if "answer" in benchmark.columns
        else F.lit(b"").alias("answer")
    )
    items = benchmark.select(F.col("item_id").cast("long"), encode_utf8("text"), answer)
    return map_rows(
        items, split_items, "item_id long, answer binary, words binary"
    ).distinct()


def _find_partition_leaks(
    shared: Broadcast, thresholds: Thresholds, rows: Rows
) -> Rows:
    """Yield the leaks of one broadcast benchmark block found in a corpus partition."""
    sections, idf, space = shared.value
    if not sections:
        return
    item_ids, *encoded = zip(*sections)
    answers, texts = (
        [np.frombuffer(value, np.uint16) for value in column] for column in encoded
    )
    margins = [len(text) + len(answer) for text, answer in zip(texts, answers)]
    queries, section_of = _build_query_vectors(sections, space)
    matcher = partial(
        _match_by_cosine,
        queries=queries,
        section_of=section_of,
        least=thresholds.cosine,
    )
    ngram_index = NgramIndex(texts, thresholds.quoted_words)
    weight_index = WeightIndex(
        texts,
        [_match_window_size(len(text)) for text in texts],
        idf[:TERMS],
        _IDF_SHARE,
    )
    for batch in batch_by_weight(
        rows, lambda row: len(row[-1]) + 2 * PASSAGE_WORDS, _BATCH_BYTES
    ):
        candidates = chain(
            _find_similarity_candidates(batch, space, matcher, weight_index, margins),
            _find_index_candidates(batch, ngram_index, margins),
            _find_index_candidates(batch, weight_index, margins),
        )
        deduplicated = map(
            set, batch_by_weight(candidates, lambda _: 1, _CANDIDATE_BATCH_SIZE)
        )
        for (doc_id, version, text), offset, section_id in chain.from_iterable(
            deduplicated
        ):
            words = np.frombuffer(text, np.uint16)
            margin = margins[section_id]
            region = words[
                max(offset - margin, 0) : offset + PASSAGE_WORDS + margin
            ].tolist()
            section, answer = texts[section_id].tolist(), answers[section_id].tolist()
            if leak := _verify_leak(section, answer, region, idf, thresholds):
                yield doc_id, version, item_ids[section_id], *leak


def _find_similarity_candidates(
    rows: list[tuple],
    space: np.ndarray,
    matcher: Callable,
    index: WeightIndex,
    margins: list[int],
) -> Rows:
    """Yield (row, passage offset, section id) for the similar pairs found by `matcher`.

    False positives with too little IDF weight to be a paraphrase are pruned before alignment. No
    exact n-gram matches are lost, because the n-gram index finds all of them.
    """
    section_margins = np.array(margins)
    for batch in iter_passage_batches(rows):
        words, bounds = _concat_words(batch.rows)
        for passage_ids, section_ids in matcher(batch.directions(space)):
            row_ids = batch.owners[passage_ids]
            offsets = batch.offsets[passage_ids]
            passage_starts = bounds[row_ids] + offsets
            margin = section_margins[section_ids]
            starts = np.maximum(passage_starts - margin, bounds[row_ids])
            ends = np.minimum(
                passage_starts + PASSAGE_WORDS + margin, bounds[row_ids + 1]
            )
            for pair in np.flatnonzero(
                index.may_hold(section_ids, words, starts, ends - starts)
            ):
                yield batch.rows[row_ids[pair]], int(offsets[pair]), int(
                    section_ids[pair]
                )


def _find_index_candidates(
    rows: list[tuple], index: NgramIndex | WeightIndex, margins: list[int]
) -> Rows:
    """Yield (row, passage offset, section id) for passages within a section's margin of a hit."""
    words, bounds = _concat_words(rows)
    row_lengths = np.diff(bounds).tolist()
    for section_ids, positions in index.find(words):
        row_ids = bounds.searchsorted(positions, "right") - 1
        positions, candidates = positions - bounds[row_ids], set()
        for row_id, pos, section_id in zip(
            row_ids.tolist(), positions.tolist(), section_ids.tolist()
        ):
            start = (
                max((pos - margins[section_id] - PASSAGE_WORDS) // STRIDE + 1, 0)
                * STRIDE
            )
            end = min(
                pos + margins[section_id] + 1, max(row_lengths[row_id] - STRIDE, 1)
            )
            candidates.update(
                (row_id, offset, section_id) for offset in range(start, end, STRIDE)
            )
        yield from (
            (rows[row_id], offset, section_id)
            for row_id, offset, section_id in candidates
        )


def _concat_words(rows: Sequence[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated words of all rows and the row boundaries, including the final end."""
    words = np.frombuffer(b"".join(row[-1] for row in rows), np.uint16)
    return words, np.cumsum([0, *(len(row[-1]) for row in rows)]) // words.itemsize


def _build_query_vectors(
    sections: list[tuple], space: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a query vector and section id for each excerpt from `_split_into_excerpts`.

    Sections too short for two excerpts have lower recall, so their cosine similarity is scaled up.
    """
    vectors = [np.zeros((0, space.shape[1]), np.float32)]
    section_ids = []
    for batch in iter_passage_batches(_split_into_excerpts(sections)):
        batch_section_ids, lengths, _ = zip(*batch.rows)
        boost = np.maximum(
            (_QUERY_WORDS + _QUERY_STEP) / np.array(lengths, np.float32), 1
        )
        vectors.append(batch.directions(space) * np.sqrt(boost)[:, None])
        section_ids += batch_section_ids
    return np.vstack(vectors), np.array(section_ids, np.int64)


def _split_into_excerpts(sections: list[tuple]) -> Rows:
    """Yield (section id, section length, words) for overlapping excerpts of each section.

    An excerpt is half a passage long, so any occurrence of it falls entirely within one passage,
    and even a short exact match covers most of an excerpt.
    """
    for section_id, (*_, encoded) in enumerate(sections):
        words = np.frombuffer(encoded, np.uint16)
        last_start = max(len(words) - _QUERY_WORDS, 0)
        for start in (*range(0, last_start, _QUERY_STEP), last_start):
            yield section_id, len(words), words[start : start + _QUERY_WORDS].tobytes()


def _match_by_cosine(
    found: np.ndarray, queries: np.ndarray, section_of: np.ndarray, least: float
) -> Hits:
    """Yield batches of passage and section ids where a query has cosine similarity >= `least`."""
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        cosines = found @ queries[start : start + _QUERY_BATCH_SIZE].T
        passage_ids, query_ids = np.divmod(
            np.flatnonzero(cosines >= least), cosines.shape[1]
        )
        section_ids = section_of[start + query_ids]
        distinct_mask = run_start_mask(passage_ids, section_ids)
        yield passage_ids[distinct_mask], section_ids[distinct_mask]


def _verify_leak(
    section: list[int],
    answer: list[int],
    region: list[int],
    idf: np.ndarray,
    least: Thresholds,
) -> tuple[float, bool] | None:
    """Return (overlap, answered) if the document region leaks the section, otherwise None."""
    min_words = min(_MIN_SHARED_WORDS, len(section))
    upper_bound = lcs_length(section, region)
    if upper_bound < max(
        min_words, min(least.answered_overlap * len(section), least.quoted_words)
    ):
        return None
    answered = lcs_length(answer, region) >= _ANSWER_SHARE * len(answer)
    required = max(
        (least.answered_overlap if answered else least.overlap) * len(section),
        min_words,
    )
    if (
        upper_bound >= required
        and (matched := _max_ordered_overlap(section, region, idf, upper_bound))
        >= required
    ):
        return matched / len(section), answered
    common_ngrams = _word_ngrams(section, least.quoted_words) & _word_ngrams(
        region, least.quoted_words
    )
    if any(2 * len(set(ngram)) > len(ngram) for ngram in common_ngrams):
        return upper_bound / len(section), answered
    return None


def _max_ordered_overlap(
    section: list[int], region: list[int], idf: np.ndarray, upper_bound: int
) -> int:
    """Return the maximum LCS length between the section and any window 1.5 times its length.

    A window must cover half the section's IDF weight, so common words alone never match.
    """
    weights = dict(zip(section, idf[np.array(section) % TERMS].tolist()))
    min_weight = _IDF_SHARE * sum(weights.values())
    longest = 0
    for start in (pos for pos, word in enumerate(region) if word in weights):
        window = region[start : start + _match_window_size(len(section))]
        if sum(map(weights.get, weights.keys() & window)) >= min_weight:
            longest = max(longest, lcs_length(section, window))
        if longest == upper_bound:
            break
    return longest


def _match_window_size(section_words: int) -> int:
    return 3 * section_words // 2


def _word_ngrams(words: list[int], size: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[start:] for start in range(size))))
