"""Transcript parsing on chats made up for the test."""

from itertools import product

import pytest

from strata.llm.transcripts import STATES, chat_turns, line_features, parse_transcript, train_roles

STYLES = [("User: ", "Assistant: "), ("[me] ", "[bot] "), ("### Question\n", "### Answer\n")]


def made_up(number, bare=()):
    """A chat of four turns, its lines' roles and where turns begin; turns in ``bare`` have no marker."""
    text, roles, begins, turns = [], [], [], []
    for k in range(4):
        role = ("user", "assistant")[k % 2]
        said = f"is it {number} or {k}?" if k % 2 == 0 else f"It is {number + k}.\nNote: a longer reply that explains number {k} in full."
        marker = "" if k in bare else STYLES[number % 3][k % 2]
        lines = f"{marker}{said}\n".split("\n")
        text += lines
        roles += [role] * len(lines)
        begins += [True] + [False] * (len(lines) - 1)
        turns.append((role, said))
    return "\n".join(text), roles, begins, turns


@pytest.fixture(scope="module")
def model(spark):
    rows = [made_up(k, bare={k % 9}) [:3] for k in range(90)] + [(None, None, None), ("a\nb", ["user"], [True])]
    return train_roles(spark.createDataFrame(rows, "text string, roles array<string>, begins array<boolean>"))


def test_roles_are_recovered_with_and_without_markers(spark, model):
    chats = {k: made_up(k, bare={k % 4}) for k in range(200, 230)}
    rows = spark.createDataFrame([(k, x[0]) for k, x in chats.items()] + [(1, None), (2, " \n")], "turns_id long, text string")
    found = {r["turns_id"]: r for r in chat_turns(rows, "text", model).collect()}
    for k, x in chats.items():
        assert [tuple(t) for t in found[k]["turns"]] == x[3]
        assert found[k]["chat"] == "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in x[3])
    assert [(found[k]["turns"], found[k]["chat"]) for k in (1, 2)] == [([], "")] * 2


def test_states_are_the_likeliest_of_all(model):
    lines = ["[me] is it 3?", "", "It is.", "Note: more"]
    shown = [sum(map(model.emission, x)) for x in line_features(lines)]

    def weight(path):
        steps = sum(model.following[a, b] for a, b in zip(path, path[1:]))
        return model.first[path[0]] + steps + sum(e[s] for e, s in zip(shown, path))

    assert tuple(model.states(lines)) == max(product(range(len(STATES)), repeat=4), key=weight)


def test_without_training_rows_every_text_still_parses(spark):
    empty = train_roles(spark.createDataFrame([], "text string, roles array<string>, begins array<boolean>"))
    assert "".join(t for _, t in parse_transcript("User: hi", empty)) in ("hi", "User: hi")


def test_words_that_only_look_like_markers_stay(model):
    text = "User: is it 3 or 4?\n\nNote: keep this word, please, in a reply of full length."
    assert [t for _, t in parse_transcript(text, model)][-1].endswith("Note: keep this word, please, in a reply of full length.")
    assert model.spoken("Note: keep this") == "Note: keep this" and model.spoken("User: hi") == "hi"


def test_speakers_of_many_names_are_known_by_the_form_of_their_markers(spark):
    # Made-up chats in which each name speaks once, so that no name is learnt by itself.
    rows = [(f"<ann{k}> is it {k}?\n[bob{k}] It is.\nNote: more", ["user", "assistant", "assistant"], [True, True, False]) for k in range(1500)]
    model = train_roles(spark.createDataFrame(rows, "text string, roles array<string>, begins array<boolean>"))
    turns = parse_transcript("<zoe> is it 7?\n[yan] It is.\nNote: more", model)
    assert turns == [("user", "is it 7?"), ("assistant", "It is.\nNote: more")]
