"""Conversations made up for the tests, with damaged turns."""

import hashlib
import itertools
import random
import re

from fleetframe.llm import conversations

COST = {"K": 0, "R": 1, "D": 2, "I": 5}


def slow_repair(turns):
    """Cheapest audits by trying every state after every turn, with whole audits as labels."""
    def better(table, state, label):
        if state not in table or label < table[state]:
            table[state] = label

    def follow(state, role):
        return {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}.get((state, role))

    # An audit that is a prefix of another sorts first only if it ends there, so all labels of equal cost are kept.
    table = {"": {(0, "")}}
    def inserts(table):
        for _ in range(2):
            for state, labels in list(table.items()):
                for role in "ua":
                    if to := follow(state, role):
                        table.setdefault(to, set()).update({(c + 5, a + "I") for c, a in labels})
        return {s: {x for x in labels if x[0] == min(labels)[0]} for s, labels in table.items()}

    table = inserts(table)
    for role, fault in turns:
        after = {}
        for state, labels in table.items():
            after.setdefault(state, set()).update({(c + 2, a + "D") for c, a in labels})
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 * (fault == "truncated")
            for new in "sua":
                if (to := follow(state, new)) and (new == role[:1] or new != "s"):
                    kept = new == role[:1]
                    after.setdefault(to, set()).update({(c + extra + (not kept), a + "RK"[kept]) for c, a in labels})
        table = inserts(after)
    return min(table.get("", set()) | table.get("a", set()))


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        if not re.search(r"[^\x20\x09-\x0D]", text):
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append(None if text.rstrip(" \t\n\x0b\x0c\r")[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def rebuilt(rows, audit):
    left, out = iter(rows), []
    for letter in audit:
        role, text = (None, "") if letter == "I" else next(left)
        if letter in "RI":
            role = "assistant" if out and out[-1][0].startswith("u") else "user"
        if letter != "D":
            out.append((role, text))
    assert next(left, None) is None and re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out))
    return "\n".join(f"{r}:{t}" for r, t in out)


def test_edits_match_all_states_of_short_conversations():
    for n in range(5):
        for turns in itertools.product("suaxUA-", repeat=n):
            rows = [(t.lower(), "blank" if t == "-" else "truncated" if t.isupper() else None) for t in turns]
            cost, edits = conversations.cheapest_edits("".join(turns))
            assert (cost, "".join(e for e, _ in edits)) == slow_repair(rows), turns


def test_reports_match_brute_force(spark):
    rng = random.Random(2)
    rows, want = [], {}
    for conv in range(150):
        turns = []
        for turn in range(rng.choice([1, 2, 5, 9, 14])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            text = rng.choice(["Yes.", "And then", " \t", "", "Why?  \n", f"So {turn}!", f"é {turn}", "No."])
            turns += [(rng.choice([turn, turn, turn + 1, None]), role, text)] * rng.choice([1, 1, 1, 2])
        rows += [(conv, *t) for t in turns]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        own = [t[1:] for t in turns]
        found, numbers = faults(own), {t[0] for t in turns} - {None}
        cost, audit = slow_repair(list(zip([r for r, _ in own], found, strict=True)))
        pairs = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(own)]
        want[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(found.count(f) for f in ("blank", "duplicate", "truncated")),
                      sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(rebuilt(own, audit).encode()).hexdigest())
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r[0]: tuple(r)[1:] for r in conversations.repair_reports(table).collect()} == want


def test_odd_rows_and_other_columns(spark):
    rows = [(1, 0, "user", "Hi.", 7), (1, 1, "assistant", "Hello.", 7), (2, None, None, None, 7), (None, 3, "assistant", "Well.", 7),
            *((3, i, "ua"[i % 2] and ("user", "assistant")[i % 2], f"Turn {i}.", 7) for i in range(3000)), (4, 0, "user", "long " * 300_000 + ".", 7)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place long")
    out = {}
    for r in conversations.repair_conversations(table).orderBy("conv_id", "turn").collect():
        out.setdefault(r["conv_id"], []).append((r["turn"], r["role"], r["text"][:9], r["edit"]))
    assert out[1] == [(0, "user", "Hi.", "K"), (1, "assistant", "Hello.", "K")]
    assert 2 not in out and None not in out  # a lone assistant turn costs less to delete than to complete
    assert [t[0] for t in out[3]] == list(range(3000)) and 4 not in out
    assert conversations.repair_conversations(table.where("false")).count() == 0
    assert {r["conv_id"]: r["audit"] for r in conversations.repair_reports(table).collect()}[2] == "D"
