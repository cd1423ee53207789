import hashlib

from catalog_engine.llm import chat


def test_events_fold_into_the_last_state_of_each_message(spark):
    # A made-up log: a streamed question, an answer that is regenerated and then edited.
    log = [(1, 0, 0, 1, "delta", "user", "Hel"), (1, 0, 0, 2, "delta", "user", "lo"), (1, 1, 0, 3, "delta", "assistant", "bad"),
           (1, 1, 0, 4, "regenerate", "assistant", "go"), (1, 1, 0, 5, "delta", "assistant", "od"),
           (2, 0, 0, 1, "delta", None, None), (2, 0, 0, 2, "edit", "user", "x"), (2, 0, 0, 3, None, "user", "<end>&lt;")]
    events = spark.createDataFrame(log, "conv_id long, turn long, part int, seq long, kind string, role string, text string")
    got = {(r["conv_id"], r["turn"]): (r["role"], r["text"]) for r in chat.final_messages(events).collect()}
    assert got == {(1, 0): ("user", "Hello"), (1, 1): ("assistant", "good"), (2, 0): ("user", "x<end>&lt;")}


def test_formatted_chats_can_be_read_back(spark):
    # Made-up turns with control strings, nulls, a repeated row and wide characters.
    rows = [(1, 1, "assistant", "<end><turn>assistant<text>é😀"), (1, 0, "user", "&lt;a&amp;"), (1, 2, "assistant", "é"), (1, 2, "assistant", "é"),
            (2, None, None, None), (2, 5, "assistant", None), (3, 0, "assistant", "\n\\</s>[INST]")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.read_back(chat.formatted_chats(chat.final_messages(chat.turn_events(df)))).collect()}
    for conv, r in got.items():
        turns = sorted((x for x in rows if x[0] == conv), key=lambda x: (x[1] is not None, x[1] or 0))
        texts = "".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in turns)
        loss = "".join(x[3] or "" for x in turns if x[2] == "assistant")
        assert r["n_turns"] == len(turns)
        assert r["turns_sha256"] == hashlib.sha256(texts.encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.read_back(chat.formatted_chats(chat.final_messages(chat.turn_events(df.limit(0))))).collect() == []


def test_plan_has_no_python_and_one_shuffle(spark):
    df = spark.createDataFrame([(1, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    out = chat.formatted_chats(chat.final_messages(chat.turn_events(df)))
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Python" not in plan and plan.count("Exchange hashpartitioning") == 1
