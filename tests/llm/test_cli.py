import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from quotemill.llm.cli import main
from quotemill.llm.queries import END_ID, PIECE_MODEL, WORD_TOKENIZER
from quotemill.llm.tokenization import resolve_vocabulary_path
from tests.llm.corpus import replace_words, generate_prose, token_ids

TEXTS = [
    generate_prose(1, 200),
    generate_prose(1, 200),
    replace_words(generate_prose(1, 200), [90], mark=""),
    generate_prose(2, 200),
    "too short",
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command on the given columns (default: ``TEXTS``) and reads its output table."""

    def run_command(
        command: str, *options, part: str = "", **columns: list
    ) -> dict[str, list]:
        table = pa.table(
            columns
            or {"doc_id": range(len(TEXTS)), "text": TEXTS, "lang": ["en"] * len(TEXTS)}
        )
        pq.write_table(table, tmp_path / "source")
        main(
            list(
                map(str, [command, tmp_path / "source", tmp_path / "target", *options])
            )
        )
        return pq.read_table(tmp_path / "target" / part).to_pydict()

    return run_command


@pytest.fixture
def tokenizer_options() -> list:
    return ["--tokenizer", resolve_vocabulary_path(WORD_TOKENIZER), "--end-id", END_ID]


@pytest.mark.parametrize(
    "command, kept",
    [("rules", [0, 1, 2, 3]), ("dedup", [0, 2, 3, 4]), ("near-dedup", [0, 3, 4])],
)
def test_filter_commands_write_retained_documents(run, command, kept):
    assert sorted(run(command)["doc_id"]) == kept


def test_classify_trains_on_separate_table(run, tmp_path):
    # Synthetic low-quality text with excessive capitals and exclamation marks.
    noisy_texts = [
        generate_prose(seed).replace("a", "A!!").replace("r", "R!!")
        for seed in range(200, 251)
    ]
    texts = [generate_prose(seed, 120) for seed in range(200)] + noisy_texts[1:]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}), tmp_path / "corpus"
    )
    pq.write_table(pa.table({"doc_id": range(150)}), tmp_path / "trusted")
    options = "--learn-from", tmp_path / "corpus", "--trusted", tmp_path / "trusted"
    assert run(
        "classify",
        *options,
        doc_id=[900, 901],
        text=[generate_prose(900, 120), noisy_texts[0]]
    )["doc_id"] == [900]


def test_language_trains_on_source_by_default(run):
    assert run("language")["lang_pred"] == ["en"] * len(TEXTS)


def test_pack_preserves_token_count_and_respects_capacity(run, tokenizer_options):
    sequence_lengths = list(
        map(sum, run("pack", *tokenizer_options, "--capacity", 128)["lengths"])
    )
    assert (max(sequence_lengths), sum(sequence_lengths)) == (
        128,
        sum(len(token_ids(text)) for text in TEXTS),
    )


def test_tokenize_writes_token_store(run, tokenizer_options):
    assert run("tokenize", *tokenizer_options, part="tokens")["token_ids"] == list(
        map(token_ids, TEXTS)
    )


def test_segmentations_are_lossless(run):
    assert run("segment", "--model", resolve_vocabulary_path(PIECE_MODEL), "--seed", 3)[
        "lossless"
    ] == [True] * len(TEXTS)


def test_conversations_are_split_into_parts(run):
    # Synthetic conversation.
    turns = {
        "conv_id": [1, 1],
        "turn": [0, 1],
        "role": ["user", "assistant"],
        "text": ["Hi", "Hello"],
    }
    assert sorted(run("chat", "--turns-per-part", 1, **turns)["text"]) == [
        "<|im_start|>assistant\nHello<|im_end|>\n",
        "<|im_start|>user\nHi<|im_end|>\n",
    ]


def test_archive_writes_index_and_refuses_to_overwrite(run):
    pages = {"page_id": [7], "url": ["https://example.org/"], "html": ["<p>Hi</p>"]}
    assert run("archive", part="index", **pages)["page_id"] == [7]
    with pytest.raises(AnalysisException, match="already exists"):
        run("archive", **pages)
