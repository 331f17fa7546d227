import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from loanatlas.llm.plans import default_tokenizer


@pytest.fixture(scope="session")
def tokenizer_file():
    return default_tokenizer()


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    """Return a function that encodes text to token IDs with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_documents(small_sample):
    """Return the (doc_id, text) rows of the small sample."""
    table = pq.read_table(
        f"{small_sample}/documents.parquet", columns=["doc_id", "text"]
    )
    return list(zip(*table.to_pydict().values()))
