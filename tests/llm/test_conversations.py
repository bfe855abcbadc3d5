"""Repairs equal a search through all edits. All conversations here are made up for the tests."""

import hashlib
import itertools
import random
import re

from fleetpulse.llm.conversations import SIGNS, Endings, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def all_repairs(signs):
    """Cost and edits of every repair with at most two rows inserted in one place."""
    ways = []
    for sign in signs:
        row = [(4, "D", "")]
        if sign != "-":
            extra = 3 * sign.isupper()
            row += [(extra, "K", sign.lower()), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        ways.append(row)
    fill = [(0, "", ""), (3, "I", "u"), (3, "I", "a"), (6, "II", "ua"), (6, "II", "au")]
    parts = [fill]
    for row in ways:
        parts += [row, fill]
    for choice in itertools.product(*parts):
        cost, edits, roles = map(sum_or_join, zip(*choice))
        if SOUND.fullmatch(roles):
            yield cost, edits


def sum_or_join(values):
    return sum(values) if isinstance(values[0], int) else "".join(values)


def test_cheapest_first_repair():
    endings = Endings()
    for length in range(3):
        for signs in itertools.product(SIGNS, repeat=length):
            assert endings.repair("".join(signs)) == min(all_repairs(signs)), signs
    draw = random.Random(5)
    for _ in range(25):
        signs = "".join(draw.choices(SIGNS, k=3))
        assert endings.repair(signs) == min(all_repairs(signs)), signs


def test_long_conversations_need_few_nodes():
    endings = Endings()
    assert len(endings.nodes) < 1000
    assert endings.repair("ua" * 50_000) == (0, "K" * 100_000)


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_whole_conversations(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
        (2, 0, "system", "Be kind."), (2, 3, "user", "Why? "), (2, 3, "user", "Why? "), (2, 5, "user", "\t"),
        (3, None, None, None),
        (4, 7, "user", "cut off"), (4, 8, "tool", "Done."),
        (None, 0, "assistant", "Yes."),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string")
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(frame).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hello.", "assistant:Hi!")),
        2: (3, 1, 1, 0, 2, 11, "KKDDI", digest("system:Be kind.", "user:Why? ", "assistant:")),
        3: (0, 1, 0, 0, 0, 4, "D", digest()),
        4: (0, 0, 0, 1, 1, 6, "KR", digest("user:cut off", "assistant:Done.")),
        None: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:Yes.")),
    }


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
