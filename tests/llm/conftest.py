import os

import pytest

from demandcast.llm.pii import fit_tagger
from demandcast.llm.pii_examples import build_synthetic_examples
from demandcast.llm.queries import TOKENIZER
from demandcast.llm.tokenizing import TokenizerFile
from tests.llm import corpus


@pytest.fixture(scope="session")
def corpus_tables(tmp_path_factory):
    return corpus.write_tables(tmp_path_factory.mktemp("corpus"), **corpus.TABLES)


@pytest.fixture(scope="session")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return TokenizerFile.read(TOKENIZER)


@pytest.fixture(scope="session")
def tagger(spark):
    return fit_tagger(build_synthetic_examples(spark))
