"""Small edge-case tables. All names, requests, pages and corrupt files are synthetic test data."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
from tests.builders import make_random_pixels, png


def timestamp_at(minute: int) -> datetime:
    return datetime(2025, 3, 30) + timedelta(minutes=minute)


def body(name: object, enrollment_date: object = "2024-09-01") -> str:
    return json.dumps({"name": name, "enrollment_date": enrollment_date})


def make_headline_html(text: str, link: str = "/a") -> str:
    return f'<div class="post__title"><a href="{link}">{text}</a></div>'


UNIT_ROWS = [
    (1, "Депо", 1500, "Київ"),
    (1, "Депо", 1500, "Київ"),
    (1, "Інше депо", 3000, "київ"),
    (2, "Депо", 3000, "Харків"),
    (3, None, 1501, "Дніпро "),
    (4, 'Склад "А", \\ нижній\nярус', -1, "Дніпро"),
    (5, "N/A", None, None),
    (6, "", 0, "Київ"),
    (None, "Без номера", 3000, "Харків"),
    (None, None, 0, None),
]

PERSONNEL_ROWS = [
    (7, "Оля", "Водій", 1, "2022-03-01 23:59:59"),
    (7, "Оля", "Водій", 1, "2022-03-01 23:59:59"),
    (7, "Оля Б", "водій", 1, "2022-03-02"),
    (None, "Яна", "Менеджер", 1, "2022-06-30T23:00:00"),
    (None, None, "Старший Менеджер складу", 6, "2022-01-01"),
    (3, " padded ", "МЕНЕДЖЕР", 1, "2022-07-01"),
    (2, 'a,"b"\\\r\nc', "Водій ", 1, "2021-12-31"),
    (1, "", "", 2, "2022-02-30"),
    (4, "null", None, 2, "2022-4-7"),
    (5, "🌿", None, 99, "31.05.2022"),
    (6, "\uffee", "Водій", None, None),
    (8, None, "Кухар", 4, "2024-02-29x"),
    (9, "#", "Кухар", 99, " 2022-05-05"),
    (2**62, "Тарас", "Кухар", 2, "0000-01-01"),
]

_EDGE_CASE_VALUES = {
    0: [None, "acme", "Acme Ltd.", "Not available", "price_king"],
    1: [None, "", "Not available"],
    2: [None, "174.5g", "approx. 190g", "188 g", "1e2g", "201G"],
    3: [None, "8GB / 12GB", "6\u00a0GB", "1.5GB", "Not available"],
    4: [None, "10.8MP", "no camera", "Dual 32MP"],
    6: [None, "X1 Máx", "x1"],
    7: [None, "3,600mAh", "5000 mAh", "4000mAh (typical)", "99999mAh"],
    8: [None, '6.1"', " 6.7 inches ", "6.4inches", "inf inches"],
    9: [None, "", "Not available", "PKR 1,2,3"],
    12: [None, "$799", "USD -5", "USD 1.2.", "USD\u00a0899", "TBA"],
    14: [None],
}


def make_phone_rows() -> list[tuple]:
    """Generate realistic records with edge-case values injected at a 1/6 rate, plus duplicates and near-duplicates."""
    rng, records = random.Random(7), []
    for index in range(90):
        ram = rng.choice([4, 6, 8, 12])
        weight = rng.randrange(150, 240)
        price = 50 * ram + weight + rng.randrange(80)
        row = [
            rng.choice(["Acme", "Acme", "Borea", "Çelik"]),
            f"Model {index % 40}",
            f"{weight}g",
            f"{ram}GB",
        ]
        row += [
            f"{rng.choice([8, 16])}MP",
            f"{rng.choice([12, 48, 50])}MP + 2MP",
            f"X{rng.randrange(1, 4)}",
        ]
        row += [
            f"{rng.randrange(30, 60)}00mAh",
            f"6.{rng.randrange(10)} inches",
            f"PKR {280 * price:,}",
        ]
        row += [
            f"INR {83 * price:,}",
            "CNY 4,999",
            f"USD {price}",
            None,
            rng.randrange(2018, 2025),
        ]
        for col_index, choices in _EDGE_CASE_VALUES.items():
            if rng.random() < 1 / 6:
                row[col_index] = rng.choice(choices)
        records.append(row)
    records += [
        records[0],
        records[0],
        records[1],
        [*records[2][:13], "Not available", records[2][14]],
    ]
    records += [[None] * 15, [None] * 15]
    return [(1000 - 3 * index, *row) for index, row in enumerate(records)]


def make_spec_file_rows() -> list[tuple]:
    header = "Company Name,Model Name,Mobile Weight,RAM,Processor,Launched Price (USA),Launched Year"
    valid_lines = [
        f"{'AB'[n % 2]},M{n},{150 + 7 * n % 31}g,{4 + n % 3}GB,X{n % 3 % 2},USD {300 + 13 * n % 97},{2018 + n % 5}"
        for n in range(30)
    ]
    files = [
        "\n".join([header, *valid_lines]).encode(),
        "\r\n".join(
            [
                "\ufeff" + header,
                "",
                valid_lines[0],
                "Çelik,Máx,NA,N/A,null,Not available,20x0",
                "",
            ]
        ).encode(),
        f"{header}\nÇelik,Máx,,nan,None,,2020.0\n".encode("latin-1"),
        b'Notes,RAM,"Model Name",RAM\n"a,""b""\r\nc",8GB,6.1" \\,9GB\n1,2,3,4,5\nshort\n \n""\n,,,\nx,"open\n1,2\n',
        b"Rating,Screen Size\n 4 ,6 inches\n4.5e0,a\rb\n9223372036854775808\n",
        b"\n\nOnly Header\n",
        b"",
    ]
    return [
        (f"specs_{9 - index}.csv", timestamp_at(index), content)
        for index, content in enumerate(files)
    ]


def make_upload_rows() -> list[tuple]:
    """Split the specification files into 7-byte chunks and return them in reverse order."""
    files = [(name, content) for name, _, content in make_spec_file_rows()]
    chunks = [
        (name, content[start : start + 7])
        for name, content in files
        for start in range(0, len(content) + 1, 7)
    ]
    return [(3 * index, *chunk) for index, chunk in enumerate(chunks)][::-1]


STUDENT_ROWS = [
    (1, "", date(2017, 1, 1)),
    (2, ' "Ада" \\ \n', date(2020, 2, 29)),
    (5, "🌿" * 100, date(2023, 12, 31)),
    (8, "Ада ", date(2021, 3, 28)),
    (9, "Ада ", date(2021, 3, 28)),
]

REQUEST_ROWS = [
    (1, timestamp_at(0), "DELETE", 9, None),
    (2, timestamp_at(1), "DELETE", 10, None),
    (4, timestamp_at(2), "POST", None, body("second on a tie")),
    (3, timestamp_at(2), "POST", 1, body("")),
    (3, timestamp_at(2), "POST", 1, body("")),
    (5, timestamp_at(2), "DELETE", 11, None),
    (30, timestamp_at(3), "POST", None, body("🌿" * 100)),
    (6, timestamp_at(4), "POST", None, body("x" * 101)),
    (7, timestamp_at(4), "POST", None, body(12)),
    (8, timestamp_at(4), "POST", None, body({"name": "nested"})),
    (9, timestamp_at(4), "POST", None, body("no such day", "2023-02-29")),
    (10, timestamp_at(4), "POST", None, body("day as number", 20240901)),
    (11, timestamp_at(4), "POST", None, body("day with time", "2024-09-01T00:00")),
    (12, timestamp_at(4), "POST", None, f"[{body('in an array')}]"),
    (13, timestamp_at(4), "POST", None, body("cut off")[:-1]),
    (14, timestamp_at(4), "POST", None, body("followed") + " by text"),
    (15, timestamp_at(4), "POST", None, None),
    (16, timestamp_at(5), "post", None, body("lower-case method")),
    (17, timestamp_at(5), "PUT", 1, body("changed")),
    (18, timestamp_at(5), "GET", 2, None),
    (19, timestamp_at(6), "DELETE", None, None),
    (20, timestamp_at(6), "DELETE", 9, None),
    (21, timestamp_at(6), "DELETE", 13, None),
    (22, timestamp_at(6), "POST", None, body(" twice ")),
    (23, timestamp_at(7), "POST", None, body(" twice ")),
    (24, timestamp_at(8), "DELETE", 14, None),
    (25, timestamp_at(9), "POST", None, body("after the highest id was deleted")),
]

PAGE_ROWS = [
    (
        1,
        "/",
        timestamp_at(5),
        200,
        "<title> A &amp; B </title>"
        + make_headline_html("One")
        + make_headline_html("One")
        + make_headline_html("Two", ""),
    ),
    (
        2,
        "/",
        timestamp_at(5),
        200,
        '<title></title><meta content="" property="og:title">'
        + make_headline_html("One"),
    ),
    (3, "/", timestamp_at(1), 200, make_headline_html("Late")),
    (
        4,
        "/",
        timestamp_at(9),
        503,
        "<title>Error</title>" + make_headline_html("Hidden"),
    ),
    (
        5,
        "/b",
        timestamp_at(2),
        200,
        make_headline_html("One")
        + make_headline_html("one")
        + "<div class=post__title></div>",
    ),
    (6, "/b", timestamp_at(3), 200, None),
    (7, "/B", timestamp_at(3), 200, '<div class="post__title">Cut <a href="/x'),
    (8, "/c", timestamp_at(3), None, None),
]

DRONE_ROWS = [
    (1, timestamp_at(0), date(2022, 12, 31), "amber", 5),
    (1, timestamp_at(0), date(2022, 12, 31), "amber", 5),
    (2, timestamp_at(1), date(2022, 12, 31), "amber", 5),
    (3, timestamp_at(2), date(2023, 1, 1), "amber", -7),
    (4, timestamp_at(3), date(2023, 3, 31), "cobalt", None),
    (5, timestamp_at(4), date(2023, 4, 1), "cobalt", 2),
    (6, timestamp_at(5), date(2024, 7, 1), "Amber", 1),
    (7, timestamp_at(6), None, "amber", 100),
    (8, timestamp_at(7), date(2022, 1, 1), None, 100),
]


def make_tinted_image(seed: int, channel: int) -> bytes:
    """Return a random-noise PNG with one dominant colour channel."""
    pixels = make_random_pixels(seed, 5 + seed % 4, 9 - seed % 3) // 3
    pixels[..., channel] += 150
    return png(pixels)


def make_image_rows() -> list[tuple]:
    files = {
        f"{split}/{class_name}/{seed}.png": make_tinted_image(
            seed + 100 * channel, channel
        )
        for channel, class_name in enumerate(["red", "Green", "синій"])
        for split, seeds in [("train", range(5)), ("val", range(5, 7))]
        for seed in seeds
    }
    files |= {
        "train/red/sub folder/copy.PNG": files["train/red/0.png"],
        "train/only train/one pixel.png": png(make_random_pixels(1, 1, 1, channels=1)),
        "val/only val/large.jpg": png(
            make_random_pixels(2, 230, 3, channels=4), filters=(4, 3, 2, 1, 0)
        ),
        "train/red/cut.png": files["train/red/1.png"][:-13],
        "train/broken/empty.png": b"",
        "val/red/page.png": b"<html></html>",
        "train/red/notes.txt": b"not an image",
        "train/loose.png": files["train/red/0.png"],
        "val/loose.png": files["train/red/0.png"],
        "Train/red/0.png": files["train/red/0.png"],
        "inbox/copy.png": files["val/red/5.png"],
        "inbox/deep/er/new.png": make_tinted_image(50, 2),
        "inbox/broken.png": b"\x89PNG",
        "inbox/readme.txt": b"hello",
    }
    return [
        (path, timestamp_at(index), content)
        for index, (path, content) in enumerate(files.items())
    ]


def make_filter_rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    colour_kernels = np.repeat(np.vstack([np.eye(3), -np.eye(3)]), 256, axis=1) / 256
    kernels = colour_kernels + rng.normal(0, 0.002, colour_kernels.shape)
    dead_filter = (4, -1000.0, kernels[0].tolist())
    return [
        *((90 - 7 * n, 0.1 * n, kernel.tolist()) for n, kernel in enumerate(kernels)),
        dead_filter,
    ]
