"""Text quality by compression: a text is good if it packs better with a dictionary of good texts.

Two zstandard dictionaries of equal size hold passages of texts labelled good and
bad. Every text is cut into short pieces, and each piece is compressed with both.
The difference of the summed sizes, as a share of their sum, tells which class
the text resembles. A logistic regression on labelled texts that are in neither
dictionary turns it into a probability.

Pieces are short so that a piece can't borrow from the text itself: what packs it
is then mostly the dictionary, for long texts as for short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import bounded
from cohortspark.llm.labelled import fit_in_task, logistic_fit, short_labelled_sample, sigmoid

DICTIONARY_BYTES = 1 << 19
#: Bytes of a passage in a dictionary, and of a piece that is compressed.
PASSAGE, PIECE = 2000, 256
LEVEL = 12


class Model(NamedTuple):
    """Dictionaries of bad and good passages, and the weights that calibrate the difference."""
    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray


def _pieces(text: bytes, size: int) -> Iterator[bytes]:
    return (text[i:i + size] for i in range(0, len(text), size))


def _dictionaries(texts: list[bytes], labels: np.ndarray) -> tuple[bytes, bytes]:
    """Passages of each class in random order, as many bytes of one as of the other."""
    passages = [[p for text, y in zip(texts, labels) if y == kind for p in _pieces(text, PASSAGE)] for kind in (0, 1)]
    size = min(DICTIONARY_BYTES, *(sum(map(len, some)) for some in passages))
    joined = []
    for some in passages:
        order = np.random.default_rng(0).permutation(len(some))
        joined.append(b"".join(some[i] for i in order)[:size])
    return joined[0], joined[1]


class SizeDifference:
    """Compares texts with two dictionaries; keeps its compressors between texts."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        bare = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False)
        self.packers = [zstandard.ZstdCompressor(compression_params=bare, dict_data=zstandard.ZstdCompressionDict(
            held, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if held else None) for held in dictionaries]

    def features(self, texts: list[bytes]) -> np.ndarray:
        """The normalised difference, its product with the text's length, and the length, on a logarithmic scale."""
        sizes = np.array([[sum(len(p.compress(piece)) for piece in _pieces(text, PIECE)) for p in self.packers]
                          for text in texts], np.float64).reshape(-1, 2)
        difference = (sizes[:, 0] - sizes[:, 1]) / np.maximum(sizes.sum(1), 1)
        length = np.log1p([len(text) for text in texts])
        return np.column_stack([10 * difference, difference * length, length / 10])


def learn(texts: list[str], labels: np.ndarray) -> Model:
    """Four texts in five go into the dictionaries; the fifth calibrates, so probabilities hold for texts not seen."""
    data = [t.encode("utf-8", "replace") for t in texts]
    inside = np.arange(len(data)) % 5 > 0
    rest = ~inside
    if not (0 < labels[inside].sum() < inside.sum() and 0 < labels[rest].sum() < rest.sum()):
        inside = rest = np.ones(len(data), bool)
    dictionaries = _dictionaries([data[i] for i in np.flatnonzero(inside)], labels[inside])
    features = SizeDifference(dictionaries).features([data[i] for i in np.flatnonzero(rest)])
    return Model(dictionaries, logistic_fit(features, labels[rest], ridge=1e-3))


def good_probabilities(docs: DataFrame, labels: DataFrame, label: str = "quality", training_rows: int = 6000,
                       training_chars: int = 20_000, where: Column | None = None) -> DataFrame:
    """doc_id and ``good``, the probability from 0 to 1 that a text is labelled 1, of every whole text.

    The model is fitted on at most ``training_rows`` labelled documents of at most
    ``training_chars`` characters each, those whose labels meet ``where``. Labels
    other than 0 and 1 count as missing.

    Null texts count as empty; empty texts get the probability that calibration
    gives a text without content. Without labels of both kinds every text gets 0.5.
    Repeated rows get equal scores; an empty table gives no rows; other columns
    are ignored.
    """
    model = fit_in_task(short_labelled_sample(docs, labels, label, training_rows, training_chars, where), learn)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        compare = SizeDifference(model.dictionaries) if model else None
        for batch in bounded(batches, "text"):
            good = np.full(batch.num_rows, 0.5)
            if compare:
                features = compare.features([t or b"" for t in batch.column("text").to_pylist()])
                # Row by row, so that rounding does not depend on the rows beside.
                good = sigmoid((features * model.weights[:-1]).sum(1) + model.weights[-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(good)], names=["doc_id", "good"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id bigint, good double"))
