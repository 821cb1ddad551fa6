import pytest
from sentencepiece import SentencePieceProcessor

from paperpulse.llm.pieces import default_model_path


@pytest.fixture(scope="session")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=default_model_path())
