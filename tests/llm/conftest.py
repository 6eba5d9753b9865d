import os

import pytest
from tokenizers import Tokenizer

from tillbook.llm.tokens import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that tokenizes a whole text directly and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
