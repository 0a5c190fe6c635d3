"""Compare token IDs, spans and decoded text with the sentencepiece library across normaliser configurations."""

import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import SentencePieceProcessor

from skillgrade.llm.arrays import TextBuffer, lengths_to_offsets
from skillgrade.llm.piece_model import PieceModel, _fields
from skillgrade.llm.sentence_pieces import (
    decode_pieces,
    default_piece_model,
    encode_pieces,
    piece_round_trips,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_text,
    table,
    build_rows_with_edge_cases,
)
from tests.support import get_physical_plan

# Strings that normalisation expands, shortens, composes, deletes or maps to spaces, plus special tokens.
EDGE_CASE_CHARS = [
    *"aeE.\n\t\0\x01▁ﬁ㍿①Ａ\u00a0\u3000\u0301\u0308¨ｶﾞ😀𝔸\ufffd\u200b",
    "\u1100\u1161",
    "\u11a8",
]
EDGE_CASE_CHARS += [
    "<s>",
    "<unk>",
    "<0x41>",
    "<ﬁm>",
    "<ﬁm>>",
    " the",
    "12",
    " ",
    " ",
    "  ",
]


def encode_protobuf_field(field_number: int, value: bytes | int) -> bytes:
    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def build_model_variant(
    character_map: str | None,
    prefix: int = 1,
    trims: int = 1,
    own_symbols: bool = False,
    fallback: bool = True,
) -> bytes:
    """Serialise the sample model with a custom normaliser, optional user-defined symbols and optional byte fallback."""
    fields = _fields(Path(default_piece_model()).read_bytes())
    model_proto = b"".join(
        encode_protobuf_field(number, value)
        for number, value in fields
        if fallback or b"\x06<0x" not in value
    )
    charsmap_dir = Path(sentencepiece.__file__).parent / "package_data"
    charsmap = (
        (charsmap_dir / f"{character_map}.bin").read_bytes() if character_map else b""
    )
    model_proto += encode_protobuf_field(
        2, encode_protobuf_field(35, fallback)
    ) + encode_protobuf_field(
        3,
        encode_protobuf_field(2, charsmap)
        + encode_protobuf_field(3, prefix)
        + encode_protobuf_field(4, trims),
    )
    for symbol in ["<ﬁm>", "<ﬁm>>"] * own_symbols:
        model_proto += encode_protobuf_field(
            1, encode_protobuf_field(1, symbol.encode()) + encode_protobuf_field(3, 4)
        )
    return model_proto


MODEL_VARIANTS = {
    "as given": lambda: Path(default_piece_model()).read_bytes(),
    "trimming": lambda: build_model_variant(None),
    "nmt_nfkc": lambda: build_model_variant("nmt_nfkc"),
    "nfkc_cf untrimmed": lambda: build_model_variant("nfkc_cf", trims=0),
    "own symbols": lambda: build_model_variant("nmt_nfkc", prefix=0, own_symbols=True),
    "no byte pieces": lambda: build_model_variant(
        "nmt_nfkc_cf", prefix=0, trims=0, fallback=False
    ),
    "unigram": lambda: build_model_variant("nmt_nfkc")
    + encode_protobuf_field(2, encode_protobuf_field(3, 1)),
}


def get_sentencepiece_spans(
    processor: SentencePieceProcessor, text: str
) -> list[tuple[int, int]]:
    return [
        tuple(span)
        for span in processor.encode_as_offset_mapping(text.encode())["offsets"]
    ]


@pytest.mark.parametrize("name", MODEL_VARIANTS)
def test_ids_and_spans_match_sentencepiece(name):
    model_proto = MODEL_VARIANTS[name]()
    rng = random.Random(1)
    processor = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(0, 9))) for _ in range(3000)
    ] + [generate_random_text(rng, 300)]
    tokens = PieceModel(model_proto).encode(
        TextBuffer(pa.array(texts)), with_markers=False
    )
    for text, start, end in zip(
        texts, lengths_to_offsets(tokens.counts), lengths_to_offsets(tokens.counts)[1:]
    ):
        assert tokens.ids[start:end].tolist() == processor.encode(text), repr(text)
        assert list(
            zip(tokens.starts[start:end], tokens.ends[start:end])
        ) == get_sentencepiece_spans(processor, text), repr(text)


@pytest.mark.parametrize("name", [*MODEL_VARIANTS, "denormalising"])
def test_decoding_arbitrary_ids_matches_sentencepiece(name):
    if name == "denormalising":
        charsmap = dict(_fields(dict(_fields(build_model_variant("nfkc_cf")))[3]))[2]
        model_proto = build_model_variant(None) + encode_protobuf_field(
            5,
            encode_protobuf_field(2, charsmap)
            + encode_protobuf_field(3, 0)
            + encode_protobuf_field(4, 0)
            + encode_protobuf_field(5, 0),
        )
    else:
        model_proto = MODEL_VARIANTS[name]()
    processor = SentencePieceProcessor(model_proto=model_proto)
    rng = random.Random(2)
    common_ids = processor.piece_to_id(
        "<unk> <s> </s> ▁ ▁ ▁▁ ▁The <0xC3> <0xA9> <0xE2> <0x96> <0x20>".split()
    )
    id_lists = [
        rng.choices([*common_ids, rng.randrange(len(processor))], k=rng.randint(0, 7))
        for _ in range(5000)
    ]
    decoded = PieceModel(model_proto).decode(
        np.array(sum(id_lists, [])), np.array([len(ids) for ids in id_lists])
    )
    assert decoded.to_pylist() == [
        processor.decode(ids) if ids else "" for ids in id_lists
    ]


def test_spans_index_original_text_before_normalisation(spark, tmp_path):
    (tmp_path / "nfkc.model").write_bytes(build_model_variant("nmt_nfkc"))
    text = "  Ｔhe   ﬁrst cafe\u0301 "
    (row,) = encode_pieces(
        create_documents_df(spark, [(1, text)]), str(tmp_path / "nfkc.model")
    ).collect()
    span_texts = [
        text.encode()[start:end].decode() for start, end in zip(row.starts, row.ends)
    ]
    assert span_texts == ["", "Ｔhe", "   ﬁrst", " cafe\u0301", ""]


def test_edge_case_and_long_texts_round_trip(spark):
    model_path = default_piece_model()
    rng = random.Random(4)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_random_text(rng, 250_000),
                "ab" * 100_000,
                " " * 1000,
            ]
        )
    )
    processor = SentencePieceProcessor(model_file=model_path)
    result_df = decode_pieces(
        encode_pieces(
            create_documents_df(spark, build_rows_with_edge_cases(texts)), model_path
        ),
        model_path,
    )
    assert "Exchange" not in get_physical_plan(result_df)
    rows = result_df.toArrow().to_pylist()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["text"] == text and row["ids"] == processor.encode(
            text, add_bos=True, add_eos=True
        )
        assert [0, *row["ends"]] == [*row["starts"], len(text.encode())]


def test_decode_handles_invalid_ids_and_empty_input(spark):
    model_path = default_piece_model()
    columns = {"doc_id": pa.int64(), "ids": pa.list_(pa.int64()), "text": pa.string()}
    rows = [(1, None, "old"), (2, [], None), (3, [None, -5, 1 << 40], None)]
    decoded = collect_by_doc_id(
        decode_pieces(table(spark, rows, **columns), model_path)
    )
    assert [(row["text"], row["size"]) for _, row in sorted(decoded.items())] == [
        (text, "clash") for text in ("", "", " ⁇ " * 3)
    ]
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), model_path), model_path
        ).collect()
        == []
    )


def test_rejects_model_with_whitespace_as_suffix():
    with pytest.raises(ValueError, match="before a word"):
        PieceModel(
            build_model_variant(None)
            + encode_protobuf_field(2, encode_protobuf_field(24, 1))
        )


def test_sample_corpus_round_trips_match_sentencepiece(spark, medium_dir):
    processor = SentencePieceProcessor(model_file=default_piece_model())
    actual = collect_by_doc_id(piece_round_trips(spark, medium_dir))
    for doc_id, doc in collect_by_doc_id(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
    ).items():
        ids = processor.encode(doc["text"] or "", add_bos=True, add_eos=True)
        digests = (
            sha256(payload).hexdigest()
            for payload in (np.array(ids, "<u4"), processor.decode(ids).encode())
        )
        assert list(actual[doc_id].values()) == [
            doc_id,
            len(ids),
            *digests,
            len((doc["text"] or "").encode()),
        ]
