import random
from datetime import datetime, timedelta

from tests.llm.support import index_by_key, table
from thawline.llm import quotations
from thawline.llm.quotations import link_conversations, split_by_quote_level

SCHEMA = "message_id long, sent_at timestamp_ntz, author string, text string"
# All messages in this module are synthetic test data.
QUESTION = "Has the ice gone out at the bridge? The gage froze over last night."


def timestamp_at(minute: int | None) -> datetime | None:
    return None if minute is None else datetime(2020, 3, 1) + timedelta(minutes=minute)


def test_splits_text_by_quote_level():
    text = "Yes.\r\n\r\nOn Monday, Kim wrote:\r\n> Sam wrote:\n> > one\n>> two\n> three\nI wrote:\nfour\n"
    text += "-----Original Message-----\nfive\n> six"
    expected = [
        (0, "Yes."),
        (2, "one\ntwo"),
        (1, "three"),
        (0, "I wrote:\nfour"),
        (1, "five"),
        (2, "six"),
    ]
    assert split_by_quote_level(text) == expected


def test_links_replies_to_parents_and_strips_quoted_text(spark):
    messages = {
        50: (0, QUESTION),
        40: (
            1,
            "Kim wrote:\n> HAS the ice gone out at\n> the bridge? The gage froze over last night.\n\nNot yet.",
        ),
        30: (2, "> The gage froze over last night.\nI will thaw it."),
        20: (3, f"Thanks.\n> Not yet.\n> > {QUESTION}"),
        19: (3, "Good.\n> This message is not in the archive.\n> > I will thaw it."),
        18: (4, "> Thanks."),
        7: (None, f"Too early to be a reply.\n> {QUESTION}"),
        6: (5, "Myself.\n> Myself."),
        5: (5, None),
        4: (5, "x" * 200_000),
        3: (6, "> " + "x" * 200_000 + "\nLong."),
    }
    rows = [
        (message_id, timestamp_at(minute), None, text)
        for message_id, (minute, text) in messages.items()
    ]
    actual = index_by_key(
        link_conversations(
            table(spark, [*rows, rows[1], (None, None, None, "no id")], SCHEMA)
        ),
        "message_id",
    )
    assert {
        message_id: (row.conversation_id, row.turn, row.parent_id, row.text)
        for message_id, row in actual.items()
    } == {
        50: (50, 0, None, QUESTION),
        40: (50, 1, 50, "Not yet."),
        30: (50, 2, 50, "I will thaw it."),
        19: (50, 3, 30, "Good."),
        20: (50, 4, 40, "Thanks."),
        18: (50, 5, 20, ""),
        7: (7, 0, None, "Too early to be a reply."),
        6: (6, 0, None, "Myself."),
        5: (5, 0, None, ""),
        4: (4, 0, None, "x" * 200_000),
        3: (4, 1, 4, "Long."),
    }


def test_reply_quoting_frequent_passage_links_to_latest_matching_message(
    spark, as_if_huge
):
    rows = [
        (i, timestamp_at(i), "a", "> Any news?\nNone." if i % 3 else "Any news?")
        for i in range(600)
    ]
    actual = index_by_key(link_conversations(table(spark, rows, SCHEMA)), "message_id")
    conversation_turns = {
        message_id: (row.conversation_id, row.turn)
        for message_id, row in actual.items()
    }
    assert conversation_turns == {i: (i - i % 3, i % 3) for i in range(600)}


def test_later_duplicate_of_turn_or_sentence_is_not_selected_as_parent(spark):
    footer = "This message is meant only for the observers of the river network."
    messages = {
        1: ("Question A", None, 1),
        2: ("Yes.\n> Question A", 1, 1),
        3: ("Question B", None, 3),
        4: ("Yes.\n> Question B", 3, 3),
        5: ("Good.\n> Yes.\n> > Question A", 2, 1),
        6: (f"Hello. The gage froze over last night. {footer}", None, 6),
        7: (f"Lunch is at noon. {footer}", None, 7),
        8: (f"I will thaw it.\n> The gage froze over last night. {footer}", 6, 6),
        9: ("Question C", None, 9),
        10: ("My parent is missing.\n> Yes.\n> > Question C", 9, 9),
    }
    rows = [
        (message_id, timestamp_at(message_id), "a", text)
        for message_id, (text, _, _) in messages.items()
    ]
    actual = index_by_key(link_conversations(table(spark, rows, SCHEMA)), "message_id")
    reply_links = {
        message_id: (row.parent_id, row.conversation_id)
        for message_id, row in actual.items()
    }
    assert reply_links == {
        message_id: message[1:] for message_id, message in messages.items()
    }


def brute_force_parent(
    reply_passages: set, earlier_passage_sets: list[set]
) -> int | None:
    best_per_level = []
    for quote_level in sorted({level for level, _ in reply_passages} - {0}):
        quoted_passages = {
            (level - quote_level, passage) for level, passage in reply_passages
        }
        scores = [
            (
                sum(len(passage) for _, passage in overlap),
                -quote_level,
                candidate_id,
                max(candidate_passages)[0] > 0 and max(overlap)[0] == 0,
            )
            for candidate_id, candidate_passages in enumerate(earlier_passage_sets)
            if (overlap := quoted_passages & candidate_passages)
            and min(overlap)[0] == 0
        ]
        best_per_level += sorted(scores)[-1:]
    return (
        (max(best_per_level) if best_per_level[0][3] else best_per_level[0])[2]
        if best_per_level
        else None
    )


def test_parents_match_brute_force(spark):
    rng = random.Random(4)
    sentences = [f"The ice at gage {i} is {'very ' * (i % 4)}thick." for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]

    def make_line(level: int) -> str:
        return "> " * level + " ".join(
            rng.choices(sentences, weights, k=rng.randint(1, 3))
        )

    texts = ["\n".join(map(make_line, range(rng.randint(1, 4)))) for _ in range(400)]
    passage_sets = [
        {
            (level, passage)
            for level, segment in split_by_quote_level(text)
            for passage in quotations._passages(segment)
        }
        for text in texts
    ]
    rows = [
        (i, timestamp_at(i // 3 if i > 20 else None), "a", text)
        for i, text in enumerate(texts)
    ]
    actual = index_by_key(link_conversations(table(spark, rows, SCHEMA)), "message_id")
    parent_ids = {message_id: row.parent_id for message_id, row in actual.items()}
    assert parent_ids == {
        i: brute_force_parent(passages, passage_sets[:i])
        for i, passages in enumerate(passage_sets)
    }


def test_empty_input_returns_no_rows(spark):
    assert link_conversations(table(spark, [], SCHEMA)).collect() == []
