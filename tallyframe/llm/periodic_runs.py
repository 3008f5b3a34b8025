"""Runs of words that repeat with a period, such as a phrase that a text says many times in a row."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import map_texts

MIN_WORDS = 6  # a shorter stretch is no run
PIECE_BYTES = 1 << 19  # text searched at once; small pieces stay in the processor's cache
MIN_PERIODS = 4  # nor is one of fewer periods
SHORT = 8  # up to this period, texts are compared with themselves at that lag
FIRST_COMPARED = 64  # words that an extension compares first; each further step compares four times as many
SPREAD = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def word_numbers(texts: list[list[bytes]]) -> np.ndarray:
    """The words of all texts as numbers, each text followed by a number found nowhere else."""
    known: defaultdict[bytes, int] = defaultdict(count().__next__)
    numbers = np.empty(sum(map(len, texts)) + len(texts), np.int64)
    at = 0
    for i, words in enumerate(texts):
        numbers[at:at + len(words)] = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        at += len(words) + 1
        numbers[at - 1] = -1 - i
    return numbers


def over_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """``combine`` over every window of ``width`` values, in about log2(width) passes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = combine(values[:-step], values[step:])
        done += step
    return values


def _hashed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> np.uint64(31))) * SPREAD + right


def _agree(left: np.ndarray, right: np.ndarray) -> int:
    """How many values the two arrays have in common at their start."""
    at, size, end = 0, FIRST_COMPARED, min(len(left), len(right))
    while at < end:
        differ = left[at:min(at + size, end)] != right[at:min(at + size, end)]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, size * 4
    return end


def _scattered(numbers: np.ndarray) -> np.ndarray:
    """Word numbers as far-apart values: hashes of blocks of small, close numbers could agree for unequal blocks."""
    values = numbers.astype(np.uint64) + SPREAD
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def minimizer_seeds(numbers: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a run may be, and its period, for periods that ``scale`` covers.

    Blocks of ``scale`` words are hashed, and the least hashes of each window
    of ``scale`` blocks are its minimizers. Within a run these stand exactly one
    period apart, so neighbours with equal hashes are seeds. Of a chain of seeds
    at one distance only the first is returned.
    """
    hashes = over_windows(_scattered(numbers), scale, _hashed)
    least = over_windows(hashes, scale, np.minimum)
    reach = over_windows(np.pad(least, scale - 1), scale, np.maximum)
    at = np.flatnonzero(reach == hashes)
    lag = np.where(hashes[at[1:]] == hashes[at[:-1]], np.diff(at), 0)
    first = (lag > 0) & (np.diff(lag, prepend=0) != 0)
    return at[:-1][first], lag[first]


def find_runs(numbers: np.ndarray, longest: int) -> np.ndarray:
    """All runs as rows (start, end, period), sorted; no text has more than ``longest`` words.

    A run of period q has 4 * q words or more. So scale m finds every q from
    (2 * m - 1) / 3 to m: two windows of m blocks, one period apart, fit into the run.
    """
    found = [np.zeros((0, 3), np.int64)]
    for lag in range(1, min(SHORT, longest // MIN_PERIODS) + 1):
        edges = np.flatnonzero(np.diff(numbers[lag:] == numbers[:-lag], prepend=False, append=False))
        found.append(np.stack([edges[::2], edges[1::2] + lag, np.full(len(edges) // 2, lag)], axis=1))
    scale, covered = (3 * SHORT + 4) // 2, SHORT
    while covered < longest // MIN_PERIODS and len(numbers) > 2 * scale:
        for at, lag in zip(*(seeds.tolist() for seeds in minimizer_seeds(numbers, scale))):
            start = at - _agree(numbers[:at][::-1], numbers[lag:at + lag][::-1])
            found.append(np.array([[start, at + lag + _agree(numbers[at:], numbers[at + lag:]), lag]]))
        scale, covered = (3 * scale + 4) // 2, scale
    runs = np.concatenate(found)
    size = runs[:, 1] - runs[:, 0]
    runs = runs[(size >= MIN_WORDS) & (size >= MIN_PERIODS * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also repeats at multiples of its period: the smallest counts.
    return runs[(np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]


def runs_and_rest(texts: list[str]) -> list[list]:
    """For each text its runs (start, length, period), and the text without the repetitions in them."""
    split = [text.encode("utf-8", "replace").split() for text in texts]
    sizes = np.array([len(words) for words in split])
    runs = find_runs(word_numbers(split), int(sizes.max()))
    begin = np.cumsum(sizes + 1) - sizes - 1
    owner = np.searchsorted(begin, runs[:, 0], "right") - 1
    of_text: dict[int, list] = defaultdict(list)
    for i, start, end, period in zip(owner.tolist(), *runs.T.tolist()):
        of_text[i].append((start - int(begin[i]), end - start, period))
    rest = []
    for i, words in enumerate(split):
        if i in of_text:
            kept = np.ones(len(words), bool)
            for start, length, period in of_text[i]:
                kept[start + period:start + length] = False
            words = [words[k] for k in np.flatnonzero(kept)]
        rest.append(b" ".join(words).decode())
    return [[of_text.get(i, []) for i in range(len(texts))], rest]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every run of each text, and the text without repetitions: doc_id, runs, collapsed.

    Words are separated by ASCII white space and numbered from 0. A run is a
    stretch of words with smallest period q (words q apart are equal) that has
    4 * q words and 6 words or more, and that can't be extended. ``collapsed``
    keeps the first period of each run and all words outside runs, joined by
    single spaces. Runs are sorted by start, then period.

    One row per input row; texts are read whole, each in one task. Null and
    empty texts have no runs and an empty ``collapsed``. Other columns are left out.
    """
    return map_texts(docs.select("doc_id", "text"), runs_and_rest, f"runs {RUNS}, collapsed string", PIECE_BYTES)


def run_summary(found: DataFrame) -> DataFrame:
    """One narrow row per row of ``periodic_runs``: the longest run, and digests of all runs and of the text left.

    Of equally long runs the first counts, then the one with the smaller
    period. Without runs its columns are null. ``exponent_milli`` is its length
    in thousandths of its period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
