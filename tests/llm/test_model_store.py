"""Round-trip tests for saving and loading models."""

import pyarrow as pa
import pytest

from tallylake.llm.html_extraction import default_extractor
from tallylake.llm.html_layouts import generate_synthetic_pages
from tallylake.llm.language import train_language_model
from tallylake.llm.model_store import (
    load_extractor,
    load_language_model,
    save_extractor,
    save_language_model,
)
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import create_df


def test_each_language_model_version_round_trips(spark, tmp_path):
    labelled = create_df(
        spark,
        [("kari tomu neka", "aa"), ("дане толи мыда", "жж")],
        "text string, lang string",
    )
    models = [train_language_model(labelled), train_language_model(labelled.limit(0))]
    assert [save_language_model(spark, model, str(tmp_path)) for model in models] == [
        1,
        2,
    ]
    texts = pa.array(["tomu kari", "толи", *filter(None, EDGE_CASE_TEXTS)])
    for version, model in zip((1, None), models):
        assert load_language_model(spark, str(tmp_path), version).predict(
            texts
        ) == model.predict(texts)


def test_extractor_round_trips_and_cannot_be_loaded_as_language_model(spark, tmp_path):
    with pytest.raises(LookupError):
        load_extractor(spark, str(tmp_path))
    extractor = default_extractor(spark)
    pages = [row.html for row in generate_synthetic_pages(spark, 50).collect()]
    save_extractor(spark, extractor, str(tmp_path))
    assert load_extractor(spark, str(tmp_path)).main_texts(
        pages
    ) == extractor.main_texts(pages)
    with pytest.raises(LookupError):
        load_language_model(spark, str(tmp_path))
