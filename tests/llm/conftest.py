import os

import pytest

from cardledger.llm.storage import work_dir


@pytest.fixture()
def folder(spark):
    return work_dir(spark, "test")


@pytest.fixture(scope="session")
def tokenizer():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture()
def documents(spark):
    """A function that makes a documents table with one more column, named like an internal one."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "s", 0, "x") for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long, f string")
    return make
