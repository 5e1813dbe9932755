"""Quality scores from compression: which labelled class does a text look like to zstandard?

A text compresses better with a dictionary built from texts like it.  Two
dictionaries, one from good and one from bad documents, compress every whole
text; the difference of the two sizes, divided by their sum and by the text's
length, says which class the text resembles.  The same is done with the text's
outline, in which runs of letters are shortened, so that layout and punctuation
count whatever the language.  A logistic model turns these numbers into a
probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.calibration import Calibration, fit
from lakeward.llm.labelled import training_sample

#: Labelled documents that the model is fitted on.
TRAINING_ROWS = 6_000
#: Bytes of a dictionary, and of the pieces that training texts are cut into.
DICTIONARY_BYTES, PIECE_BYTES = 16_000, 1_000

#: Lower-case and non-ASCII letters, capitals and digits, each as one character.
_KINDS = bytes(97 if 97 <= c <= 122 or c >= 128 else 65 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else c for c in range(256))
_LOWER, _UPPER = re.compile(rb"a{2,}"), re.compile(rb"A{3,}")


def outline(text: bytes) -> bytes:
    """``text`` with every run of lower-case letters as one letter and every run of capitals as two."""
    return _UPPER.sub(b"AA", _LOWER.sub(b"a", text.translate(_KINDS)))


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary; too few texts to train on serve as the dictionary themselves."""
    pieces = [text[i : i + PIECE_BYTES] for text in texts for i in range(0, len(text), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(pieces)[-DICTIONARY_BYTES:]


@dataclass
class ClassCompressors:
    """Dictionaries of bad and good texts, then of their outlines."""

    dictionaries: list[bytes]
    _compressors: list = field(default_factory=list, repr=False, compare=False)

    def __getstate__(self):
        return {"dictionaries": self.dictionaries, "_compressors": []}

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        """Size differences and compressibility of each whole text."""
        if not self._compressors:
            bare = {"level": 3, "write_content_size": False, "write_dict_id": False}
            self._compressors = [zstandard.ZstdCompressor(**bare, dict_data=zstandard.ZstdCompressionDict(d)) for d in self.dictionaries]
            self._compressors.append(zstandard.ZstdCompressor(**bare))
        bad, good, bad_outline, good_outline, plain = (c.compress for c in self._compressors)
        rows = []
        for text in texts:
            raw = (text or "").encode(errors="replace")
            lines = outline(raw)
            a, b, c, d = len(bad(raw)), len(good(raw)), len(bad_outline(lines)), len(good_outline(lines))
            rows.append(((a - b) / (a + b), (a - b) / (len(raw) + 20), (c - d) / (c + d), (c - d) / (len(lines) + 20), len(plain(raw)) / (len(raw) + 20)))
        return np.array(rows, float).reshape(-1, 5)


def build_compressors(texts: Iterable[str], labels: Iterable[int]) -> ClassCompressors:
    """Dictionaries from texts labelled 0 (bad) and 1 (good)."""
    by_class: dict[int, list[bytes]] = {0: [], 1: []}
    for text, label in zip(texts, labels, strict=True):
        by_class[int(label)].append(text.encode(errors="replace"))
    outlines = [[outline(text) for text in by_class[c]] for c in (0, 1)]
    return ClassCompressors([_dictionary(texts) for texts in (by_class[0], by_class[1], *outlines)])


@dataclass(frozen=True)
class QualityModel:
    """Class dictionaries and the calibration of their sizes."""

    compressors: ClassCompressors
    calibration: Calibration

    def score(self, text: Column) -> Column:
        """Probability that a text is good, over the whole text; a null text scores as an empty one."""
        model = self

        @F.pandas_udf("double")
        def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(model.calibration.probability(model.compressors.features(texts)), dtype=float)

        return probability(text)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learns from the documents that ``labels`` (doc_id, quality) marks, at most ``rows`` of them.

    One half of the sample builds the dictionaries and the other half sets the
    calibration, as a dictionary compresses the texts it was built from too well.
    """
    sample = training_sample(docs, labels, "quality", rows)
    half = np.arange(len(sample)) % 2 == 0
    compressors = build_compressors(sample["text"][half], sample["label"][half])
    return QualityModel(compressors, fit(compressors.features(sample["text"][~half]), sample["label"][~half].to_numpy(float)))
