"""Toxicity by compression distance.

Every window of a document is compressed with two zstandard dictionaries, an ordinary and a toxic
one; the bytes that the toxic dictionary saves measure how much the window shares with toxic text. The savings over all windows are turned into a
probability by a calibration on labelled documents that the dictionaries have not seen.

Texts of both kinds are mostly alike, so a dictionary trained on toxic texts would hold mostly
ordinary strings. The ordinary dictionary is trained; the toxic one extends it by all strings that
mark toxic documents: runs of byte 6-grams significantly more frequent in them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.labelled import labelled_sample, logistic, logistic_fit
from ledgerlens.llm.text_blocks import LOWER_ASCII

GRAM = 6
WINDOW, OVERLAP = 256, 24
ORDINARY_BYTES = 8192
PIECES = 100_000  # of ordinary texts, spread evenly, that the dictionary is trained on
TOXIC = 0.3  # the score from which a text counts as toxic
RISK = 0.01  # that any 6-gram is taken for a mark by chance


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def _grams(text: bytes) -> np.ndarray:
    codes = np.frombuffer(text, np.uint8).astype(np.uint64)
    count = max(0, len(codes) - GRAM + 1)
    grams = np.zeros(count, np.uint64)
    for k in range(GRAM):
        grams = grams * np.uint64(256) + codes[k:k + count]
    return grams


def _document_counts(texts: list[bytes], block: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """In how many texts each 6-gram occurs; memory holds one block of texts' grams at a time."""
    grams, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for start in range(0, len(texts), block):
        found, seen = np.unique(
            np.concatenate([np.unique(_grams(t)) for t in texts[start:start + block]]),
            return_counts=True)
        grams, at = np.unique(np.concatenate([grams, found]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, seen]), len(grams)).astype(np.int64)
    return grams, counts


def _evidence(toxic: np.ndarray, ordinary: np.ndarray, share: float) -> np.ndarray:
    """Minus the logarithm of a bound on the chance that strings without a meaning lean so far
    to toxic documents, which are ``share`` of all (Chernoff's bound on the binomial tail)."""
    total = np.maximum(toxic + ordinary, 1)
    here = toxic / total
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (np.where(here > 0, here * np.log(here / share), 0)
                + np.where(here < 1, (1 - here) * np.log((1 - here) / (1 - share)), 0))
    return np.where(here > share, total * gain, 0)


def _cores(places: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Which of a text's 6-grams are marks and not just the surroundings of a clearer one."""
    here = weight[places]
    near = np.lib.stride_tricks.sliding_window_view(np.pad(here, GRAM - 1), 2 * GRAM - 1).max(1)
    return (here > 0) & (2 * here >= near)


def marking_strings(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Strings that mark toxic documents, most frequent first.

    A 6-gram marks them if chance explains its share of toxic documents with a probability of
    at most ``RISK`` over all 6-grams, however frequent others are. It has to do so where no
    overlapping 6-gram is twice as clear, or parts of common words next to an insult would
    count. Neighbouring marks form one string; strings with no mark of their own are left out.
    """
    grams, seen = _document_counts(toxic)
    others, counts = _document_counts(ordinary)
    if not len(grams) or not len(others):
        return []
    at = np.minimum(np.searchsorted(others, grams), len(others) - 1)
    there = np.where(others[at] == grams, counts[at], 0)
    share, least = len(toxic) / (len(toxic) + len(ordinary)), np.log(len(grams) / RISK)
    weight = _evidence(seen, there, share)
    weight[weight < least] = 0
    texts = [t for t in toxic if len(t) >= GRAM]
    alone = np.zeros(len(grams), np.int64)
    for text in texts:
        places = np.searchsorted(grams, _grams(text))
        alone[np.unique(places[_cores(places, weight)])] += 1
    weight[_evidence(alone, there, share) < least] = 0
    strings: Counter[bytes] = Counter()
    for text in texts:
        cores = _cores(np.searchsorted(grams, _grams(text)), weight)
        edges = np.flatnonzero(np.diff(cores.astype(np.int8), prepend=0, append=0))
        strings.update(text[a:b + GRAM - 1] for a, b in zip(edges[::2], edges[1::2]))
    known: set[int] = set()
    chosen = []
    for string, _ in strings.most_common():
        marks = set(_grams(string).tolist())
        if not marks <= known:
            known |= marks
            chosen.append(string)
    return chosen


def _compressor(dictionary: bytes):
    import zstandard

    reach = max(14, len(dictionary).bit_length())  # all of the dictionary can be found
    settings = zstandard.ZstdCompressionParameters(
        window_log=reach + 2, chain_log=reach, hash_log=reach, search_log=4, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_GREEDY, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    content = zstandard.ZstdCompressionDict(dictionary,
                                            dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress


class WindowSavings:
    """What the toxic dictionary saves on each window of a text."""

    def __init__(self, ordinary: bytes, toxic: bytes) -> None:
        self.ordinary, self.toxic = _compressor(ordinary), _compressor(ordinary + toxic)

    def features(self, text: bytes) -> tuple[float, float, float]:
        """Largest saving, mean of the three largest, and share of bytes saved over the text."""
        text = text.translate(LOWER_ASCII)
        windows = (text[i:i + WINDOW]
                   for i in range(0, max(1, len(text) - OVERLAP), WINDOW - OVERLAP))
        saved = np.array([len(self.ordinary(w)) - len(self.toxic(w)) for w in windows])
        top = np.sort(saved)[-3:]
        return float(top[-1]), float(top.mean()), 100 * float(saved.sum()) / (len(text) + WINDOW)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 4000,
                 id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Train on at most ``rows`` labelled documents of each kind.

    Two thirds train the dictionaries, the rest the calibration. Without toxic or without
    ordinary documents, every text gets the share of toxic labels as its score.
    """
    import zstandard

    texts, marked = labelled_sample(docs, labels, label, rows, id_col, text_col)
    low = [t.translate(LOWER_ASCII) for t in texts]
    learn = np.arange(len(texts)) % 3 != 0
    toxic = [t for t, y, k in zip(low, marked, learn) if k and y == 1]
    ordinary = [t for t, y, k in zip(low, marked, learn) if k and y == 0]
    strings = b""
    pieces = [t[i:i + 64] for t in ordinary for i in range(0, len(t), 64)]
    pieces = pieces[::len(pieces) // PIECES + 1]
    try:
        base = zstandard.train_dictionary(2 * ORDINARY_BYTES, pieces, k=24, d=6).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take all of it
        base = b" " * 8 + b"".join(pieces)
    base = base[-ORDINARY_BYTES:]
    if toxic and ordinary:
        strings = b"".join(reversed(marking_strings(toxic, ordinary)))
    savings = WindowSavings(base, strings)
    features = np.array([savings.features(t) for t, k in zip(texts, learn) if not k])
    answers = marked[~learn]
    weights = logistic_fit(features, answers) if len(features) else np.zeros(4)
    # The sample holds more toxic documents than the labels do: restore their share.
    known = labels.filter(F.col(label).isin(0, 1)).agg(F.avg(label)).first()[0] or 0.0
    share = answers.mean() if len(answers) else 0.5
    weights[-1] += _log_odds(known) - _log_odds(share)
    return ToxicityModel(base, strings, weights)


def _log_odds(share: float) -> float:
    share = min(max(float(share), 1e-3), 1 - 1e-3)
    return float(np.log(share / (1 - share)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a whole text is toxic; a null text scores as an empty one."""
    state = vars(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        savings = WindowSavings(state["ordinary"], state["toxic"])
        for texts in batches:
            features = [savings.features((t or "").encode()) for t in texts]
            yield pd.Series(logistic(np.array(features).reshape(-1, 3), state["weights"]))

    return score(text)
