"""A small synthetic dataset of edge cases. All mails and corrupted values are generated for tests.

The data is skewed: a third of the archive is a single campaign from one sender, and a third of
each feed shares one key.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

HEADER = ["Message ID", "Sender", "Subject", "Message", "Spam/Ham", "Date"]
STOP_WORDS = ["the", "a", "and", "do", "not", "can", "i"]
TOPICS = {
    "spam": [f"prize{letter}" for letter in "abcdefghijklmno"],
    "ham": [f"agenda{letter}" for letter in "abcdefghijklmno"],
}
COMMON_WORDS = [
    *STOP_WORDS,
    "Hello",
    "today",
    "please",
    "Straße",
    "привет",
    "你好",
    "a_b",
    "𝒳𝒴",
    "ｚｚ",
]
NOISE_FRAGMENTS = [
    "",
    " ",
    "\0",
    "he\0llo",
    "<b>",
    "</b>",
    "<",
    ">",
    "<<a>>",
    "<a\nb>",
    "<a\rb>",
    "&amp;",
    '"',
    '""',
    '("so")',
    "\\",
    '\\"',
    ",",
    ",,",
    "1,5",
    "1:",
    "\r\n",
    "\r",
    "\n\n",
    "\t",
    "\xa0",
    "\x85",
    "\x1f",
    "\u200b",
    "\u2028",
    "\u3000",
    "\ufffd",
    "e\u0301e",
    "😀",
    "½²",
    "...",
    "---",
    ".",
    "./",
    "don't",
    "cannot",
    "gonna's",
    "dogs'",
    "''",
    "n't",
    "NA",
    "null",
    "#",
    "http://a.example/x",
    "https://b.example,http://c.example",
    "HTTP://d.example",
    "ht\0tp://e.example",
    "http:// ",
    '<img src="http://i.example/1.png">',
    "<img\nsrc='https://i.example/2.png'>",
    '<img src="http://i.example/3.png" data-src="http://i.example/4.png"',
    '<IMG SRC="http://x">',
]
DIRTY_IDS = ["", "NA", "007", "x1", "9" * 19, "8\n"]
DIRTY_LABELS = [None, "", "SPAM", "ham ", "unsure"]
SPAM_CAMPAIGN = {
    "sender": "bulk@relay.example",
    "message": "prizea prizeb http://a.example now",
}
START_TIME = datetime(2024, 3, 8)


def generate_dirty_text(rng: random.Random, n_parts: int) -> str:
    return "".join(
        rng.choice(NOISE_FRAGMENTS + COMMON_WORDS) + rng.choice(["", " "])
        for _ in range(n_parts)
    )


def generate_message(rng: random.Random, label: str) -> str | None:
    if rng.random() < 0.08:
        return rng.choice([None, "", " ", "NA", "<p></p>", "\0", "?!"])
    other_label = "ham" if label == "spam" else "spam"
    words = rng.choices(
        TOPICS[label] * 3 + TOPICS[other_label] + COMMON_WORDS, k=rng.randint(2, 12)
    )
    return " ".join(
        [
            *words,
            f"rare{rng.randrange(500)}",
            generate_dirty_text(rng, rng.randint(0, 5)),
        ]
    )


def generate_csv_bytes(rng: random.Random, records: list[list[str]]) -> bytes:
    """Build valid CSV with mixed line endings and blank lines, then add NULs and invalid UTF-8."""

    def format_cell(cell: str) -> str:
        is_quoted = any(char in cell for char in ',"\r\n') or rng.random() < 0.2
        return '"' + cell.replace('"', '""') + '"' if is_quoted else cell

    text = ",".join(map(format_cell, HEADER))
    for record in records:
        text += rng.choice(["\n", "\r\n", "\r", "\n\n"]) + ",".join(
            map(format_cell, record)
        )
    text += rng.choice(["", "\n", "\r\n", "\n\n"])
    noise = [b"\xff", b"\xc0\xaf", b"\xed\xa0\x80", b"\xe2\x82", *[b""] * 400]
    data = b"".join(char.encode() + rng.choice(noise) for char in text)
    return b"".join(
        bytes([0, byte] if rng.random() < 0.02 else [byte]) for byte in data
    )


def generate_csv_record(rng: random.Random) -> list[str]:
    if rng.random() < 1 / 3:
        return [
            "7",
            "bulk@relay.example",
            "Win",
            "prizea prizeb now",
            "spam",
            "2023-01-01",
        ]
    label = rng.choice(["spam", "ham"])
    record_id = rng.choice([str(rng.randrange(200))] * 20 + DIRTY_IDS)
    cells = [
        record_id,
        generate_dirty_text(rng, 1),
        generate_dirty_text(rng, 3),
        generate_message(rng, label) or "",
        label,
    ]
    return [*cells, "N/A", "surplus", generate_dirty_text(rng, 40)][
        : rng.choice([6] * 20 + [1, 3, 7, 8])
    ]


def write_tables(folder: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    inbox = _generate_inbox(rng)
    words = [*TOPICS["spam"][:10], *TOPICS["ham"][:10], "hello", "...", "unused"]
    vectors = (
        np.random.default_rng(seed).normal(0, 0.2, (len(words), 100)).astype(np.float32)
    )
    lookups = [
        "hello",
        "hello",
        "Hello",
        " hello",
        "the",
        "",
        None,
        "prizea",
        "sender",
        "nowhere",
    ]
    tables = {
        "mails": _generate_mails(rng),
        "mail_files": _generate_files(rng),
        "inbox": inbox,
        "verdicts": _generate_verdicts(rng, inbox),
        "word_lookups": [
            {"lookup_id": n, "word": word} for n, word in enumerate(lookups)
        ],
        "stored_vectors": [
            {"word": w, "vector": vector} for w, vector in zip(words, vectors)
        ],
        "stop_words": [{"word": word} for word in STOP_WORDS],
        "documents": _generate_documents(random.Random(seed)),
    }
    for name, rows in tables.items():
        shuffled = pa.Table.from_pylist(rng.sample(rows, len(rows)))
        pq.write_table(shuffled, folder / f"{name}.parquet")


def _generate_mail(rng: random.Random, mail_id: int, label: str) -> dict:
    return {
        "mail_id": mail_id,
        "sender": rng.choice(
            [None, "", "A@x.example", "a@x.example", "Bo <bo@y.example>"]
        ),
        "subject": rng.choice([None, generate_dirty_text(rng, 4)]),
        "message": generate_message(rng, label),
    }


def _generate_mails(rng: random.Random) -> list[dict]:
    mails = []
    for mail_id in range(-5, 295):
        label = rng.choice(["spam", "ham", "ham"])
        mail = _generate_mail(rng, mail_id, label)
        if rng.random() < 1 / 3:
            label = rng.choice(["spam"] * 9 + ["ham"])
            mail |= SPAM_CAMPAIGN
        spam_ham = rng.choice([label] * 60 + DIRTY_LABELS)
        mails.append(
            mail | {"spam_ham": spam_ham, "sent_date": rng.choice([None, "2023-01-02"])}
        )
    mails[10]["message"] = " ".join(rng.choices(COMMON_WORDS, k=3000)) + " lastword"
    return mails


def _generate_documents(rng: random.Random) -> list[dict]:
    topics = {
        "shop": "spam",
        "Shop": "spam",
        "work": "ham",
        "work ": "ham",
        "": "ham",
        None: "ham",
    }
    sources = [*rng.choices(list(topics), k=150), *(f"rare {n}" for n in range(6))]
    return [
        {
            "doc_id": doc_id,
            "text": generate_message(rng, topics.get(source, "ham")),
            "source": source,
        }
        for doc_id, source in enumerate(sources, start=-4)
    ]


def _generate_files(rng: random.Random) -> list[dict]:
    sizes = [0, 1, 150, *(rng.randint(2, 25) for _ in range(9))]
    contents = [b"", b"\0\xff\0"]
    contents += [
        generate_csv_bytes(rng, [generate_csv_record(rng) for _ in range(n)])
        for n in sizes
    ]
    times = [
        START_TIME,
        START_TIME + timedelta(microseconds=500),
        START_TIME + timedelta(days=2, hours=2.5),
    ]
    return [
        {"file_id": file_id, "exported_at": rng.choice(times), "content": content}
        for file_id, content in enumerate(contents, start=-3)
    ]


def _generate_inbox(rng: random.Random) -> list[dict]:
    mails = []
    for mail_id in range(290, 370):
        received = START_TIME + timedelta(minutes=30 * rng.randrange(200))
        delay = rng.choice(
            [None, *(timedelta(seconds=s) for s in (0, 3600, 3600.5, 9e5, -9e4))]
        )
        times = {
            "sent_at": None if delay is None else received - delay,
            "received_at": received,
        }
        mails.append(_generate_mail(rng, mail_id, rng.choice(["spam", "ham"])) | times)
    mails[-1] |= {"message": None, "received_at": START_TIME + timedelta(days=30)}
    return mails + rng.sample(mails, 10) + [mails[20]] * 45


def _generate_verdicts(rng: random.Random, inbox: list[dict]) -> list[dict]:
    verdicts = []
    for verdict_id in range(180):
        mail = rng.choice([inbox[30], rng.choice(inbox[:70]), rng.choice(inbox[:70])])
        delay = timedelta(hours=rng.choice([-1, 0, 0, 5, 168, 168.0001, 900]))
        verdicts.append(
            {
                "verdict_id": verdict_id,
                "mail_id": rng.choice(
                    [mail["mail_id"]] * 6 + [rng.randrange(290)] * 2 + [9999]
                ),
                "spam_ham": rng.choice(["spam", "ham"] * 15 + DIRTY_LABELS),
                "reported_at": mail["received_at"] + delay,
            }
        )
    return verdicts + rng.sample(verdicts, 30)
