import pytest
from tokenizers import Tokenizer

from churnledger.llm.queries import TOKENIZER_FILE
from churnledger.llm.vocabulary import Vocabulary
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a function that encodes text to token ids directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
