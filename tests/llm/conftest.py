import pytest
from tokenizers import Tokenizer

from retail_mart.llm.queries import VOCABULARY
from retail_mart.llm.tokens import vocabulary_file
from retail_mart.operators import joins


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with broadcast joins, then with the shuffle joins used for a large corpus."""
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(joins, "is_small", lambda *_: False)


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return vocabulary_file(VOCABULARY)


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that gets a full text's token IDs directly from `tokenizers`."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
