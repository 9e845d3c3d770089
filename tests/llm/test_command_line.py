"""Test the text jobs' CLI, and that their executor code can be unpickled without the package installed."""

import subprocess
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from casalens.llm import (
    dart_minhash,
    language_model,
    main_text,
    overlap,
    pieces,
    quality_classifier,
    toxicity,
)
from casalens.llm.__main__ import main
from casalens.sources.store import Store


def test_output_is_stored_under_job_name(spark, small_sample, tmp_path):
    main(["page_texts", "--source", small_sample, "--output", str(tmp_path)])
    output_df = Store(spark, str(tmp_path)).read("page_texts")
    assert output_df.count() == len(pd.read_parquet(f"{small_sample}/pages.parquet"))


def test_executor_code_unpickles_without_package_installed(tmp_path):
    model = toxicity.fit_toxicity(
        pa.array(["kind words", "other words"]), np.array([0, 1])
    )
    functions = [
        main_text.main_text,
        pieces.sample_pieces,
        dart_minhash.signatures,
        overlap.block_similarity,
    ]
    pickled = cloudpickle.dumps(
        [model, language_model.Scorer, quality_classifier.QualityModel, *functions]
    )
    script = "import pickle, sys; sys.modules['casalens'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
