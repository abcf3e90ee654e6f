import pytest
from tokenizers import Tokenizer

from garimpo.llm.corpus import tokenizer_file
from garimpo.llm.queries import BYTE_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_path():
    return tokenizer_file(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
