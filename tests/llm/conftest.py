import pytest
from tokenizers import Tokenizer

from reviewtide.llm.queries import get_word_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_word_tokenizer_path())
