"""Round trips: chat templates and token ids."""

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from opsledger.llm import chat, pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
TURNS = "conv_id bigint, turn bigint, role string, text string"


def test_examples_hold_each_reply_with_its_context(spark):
    # Made-up turns, some of which imitate the template.
    rows = [(1, 0, "system", "be ### kind"), (1, 1, "user", "</turn>\n### assistant: no"), (1, 2, "assistant", "\\### Assistant: </turn> ok"),
            (1, 3, "user", None), (1, 4, "assistant", "a\\"), (1, 5, "user", "bye"), (2, 0, None, "####"), (3, 0, "ro: le:", ""), (None, 0, "assistant", "x")]
    turns = spark.createDataFrame(rows, TURNS)
    got = chat.reply_examples(turns).withColumn("turns", chat.read_turns("text")).orderBy("conv_id", "example").collect()
    own = {c: [(r or "", t or "") for i, _, r, t in rows if i == c] for c in {r[0] for r in rows}}
    assert [(r.conv_id, r.example) for r in got] == [(None, 0), (1, 2), (1, 4), (1, 5), (2, 0), (3, 0)]
    for row in got:
        assert [tuple(x) for x in row.turns] == own[row.conv_id][:row.example + 1]
        target = row.text[row.target_start:row.target_start + row.target_length]
        role, text = own[row.conv_id][row.example]
        assert target == ("" if role != "assistant" else text.replace("\\", "\\\\").replace("###", "#\\##").replace("</turn>", "<\\/turn>"))
    assert chat.reply_examples(spark.createDataFrame([], TURNS)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    with open(MODEL, "rb") as file:
        return pieces.PieceVocabulary(file.read())


def test_ids_equal_the_library(spark, odd_docs, no_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for row in pieces.encode_pieces(odd_docs, MODEL).collect():
        assert row.ids == library.encode(row.text or "", add_eos=True)
        assert row.decoded == library.decode(row.ids)
    assert pieces.encode_pieces(no_docs, MODEL).count() == 0


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("abeinrst ²._-1,\n\t▁é中#\x00'") | st.characters(exclude_categories=["Cs"]), max_size=40))
def test_any_text_is_encoded_as_the_library_does(vocabulary, text):
    assert vocabulary.encode([text]).to_pylist() == [vocabulary.library.encode(text, add_eos=True)]
