import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from topcut.llm.corpus import DOCUMENTS, LABELS
from topcut.llm.queries import PIECE_MODEL_FILE, RANK_FILE
from topcut.llm.vocabulary import SPLIT_PATTERN, read_ranks, resolve_tokenizer_file
from topcut.sources.inputs import read_tables


@pytest.fixture(scope="session")
def labelled(spark, sample):
    """Synthetic document and label tables, large enough to measure held-out accuracy."""
    return read_tables(spark, str(sample.folder.with_name("sf0.1")), DOCUMENTS, LABELS)


@pytest.fixture(scope="session")
def true_ids():
    ranks = read_ranks(resolve_tokenizer_file(RANK_FILE))
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="session")
def true_count():
    processor = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_file(PIECE_MODEL_FILE))
    )
    return lambda text: len(processor.encode(text or ""))
