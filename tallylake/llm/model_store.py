"""Versioned storage for trained models, so that a model is trained once and reused for later batches of a corpus.

Each version is a file of plain arrays, never a pickle. A version is committed only once it is recorded in the
directory's journal, so an interrupted save leaves the previous version in use.
"""

from dataclasses import asdict
from io import BytesIO
from typing import Any
from uuid import uuid4

import numpy as np
from pyspark.sql import SparkSession

from tallylake.llm.boosted_trees import BoostedTrees
from tallylake.llm.cross_parsing import SuffixAutomaton
from tallylake.llm.html_extraction import Extractor
from tallylake.llm.language import LanguageModel
from tallylake.sources.journal import Journal
from tallylake.sources.storage import join_path, read_bytes, write_bytes

_LANGUAGES = "language model"
_EXTRACTOR = "extractor"


def save_language_model(
    spark: SparkSession, model: LanguageModel, model_dir: str
) -> int:
    """Save the model as a new version in ``model_dir`` and return the version number."""
    arrays = {"languages": model.languages, "bits_per_phrase": model.bits_per_phrase}
    for index, automaton in enumerate(model.automata):
        arrays |= {
            f"{name}_{index}": array for name, array in automaton._asdict().items()
        }
    return _save_arrays(spark, model_dir, _LANGUAGES, arrays)


def load_language_model(
    spark: SparkSession, model_dir: str, version: int | None = None
) -> LanguageModel:
    """Load the given version of the language model, or the latest by default."""
    arrays = _load_arrays(spark, model_dir, _LANGUAGES, version)
    languages = arrays["languages"].tolist()
    automata = [
        SuffixAutomaton(*(arrays[f"{name}_{n}"] for name in SuffixAutomaton._fields))
        for n in range(len(languages))
    ]
    return LanguageModel(languages, automata, arrays["bits_per_phrase"])


def save_extractor(spark: SparkSession, extractor: Extractor, model_dir: str) -> int:
    """Save the extractor as a new version in ``model_dir`` and return the version number."""
    token_arrays = {
        "tokens": list(extractor.leanings),
        "leanings": list(extractor.leanings.values()),
    }
    return _save_arrays(
        spark, model_dir, _EXTRACTOR, token_arrays | asdict(extractor.trees)
    )


def load_extractor(
    spark: SparkSession, model_dir: str, version: int | None = None
) -> Extractor:
    """Load the given version of the extractor, or the latest by default."""
    arrays = _load_arrays(spark, model_dir, _EXTRACTOR, version)
    token_scores = dict(
        zip(arrays.pop("tokens").tolist(), arrays.pop("leanings").tolist())
    )
    return Extractor(
        token_scores, BoostedTrees(**arrays | {"depth": int(arrays["depth"])})
    )


def _save_arrays(
    spark: SparkSession, model_dir: str, kind: str, arrays: dict[str, Any]
) -> int:
    buffer = BytesIO()
    file_name = f"{uuid4().hex}.npz"
    journal = Journal(spark, join_path(model_dir, "journal"))
    np.savez_compressed(buffer, **arrays)
    write_bytes(spark, join_path(model_dir, file_name), buffer.getvalue())
    journal.append(kind=kind, file=file_name)
    return len(journal)


def _load_arrays(
    spark: SparkSession, model_dir: str, kind: str, version: int | None
) -> dict[str, np.ndarray]:
    journal = Journal(spark, join_path(model_dir, "journal"))
    version = len(journal) if version is None else version
    entry = journal.entries(skip=version - 1)[0] if 0 < version <= len(journal) else {}
    if entry.get("kind") != kind:
        raise LookupError(f"{model_dir} holds no such {kind}")
    return dict(
        np.load(BytesIO(read_bytes(spark, join_path(model_dir, entry["file"]))))
    )
