"""Small synthetic input tables that cover the edge cases the schemas allow."""

import datetime as dt
import itertools
import random

from leadlight.tasks import FRAUD_EVENTS, TASKS

IDS = [
    *(f"C{number}" for number in range(60)),
    "c1",
    " C1",
    "",
    "NA",
    "É9",
    "\U0001f600",
    "\N{FULLWIDTH TILDE}",
]
SKEWED_ID = "C7"
MIDNIGHT = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
DATES = [
    None,
    "",
    "1990-05-17",
    "2001-01-01",
    "1986-01-01",
    "2026-01-01",
    "2025-12-31",
    "2030-02-01",
    "0900-01-01",
]
BAD_DATES = [
    "2019-02-30",
    "0000-01-01",
    "2020-1-5",
    " 2020-01-05",
    "2020-01-05\n",
    "2020-01-05 10:00",
    "2020",
    "N/A",
]
TEXTS = [
    None,
    "",
    " ",
    "NA",
    " NA ",
    "Null",
    'say "hi", twice',
    "back\\slash\\",
    "two\r\nlines",
    "ヌモリ",
    "x" * 5000,
]
STATES = [None, "", " \t", "QA", "qa ", "\N{EM SPACE}Qa\xa0", "XA\n", "za", "ÉA", "q a"]
TYPES = [
    None,
    "",
    "checking",
    " Checking",
    "SAVINGS\xa0",
    "credit_card",
    "credit card",
    "mortgage",
    "Épargne",
    "a.b",
]


def make_edge_case_tables():
    """Return the edge-case rows by table name, as keyword arguments for ``write_tables``."""
    rng = random.Random(5)
    choice = rng.choice

    def random_customer_id():
        return (
            SKEWED_ID if rng.random() < 1 / 3 else choice([*IDS, "ghost", "ORPHAN-1"])
        )

    def random_number(*typical_values):
        return choice([None, 0.0, -12.5, *typical_values, *typical_values])

    customers = [
        {
            "row_no": row_no,
            "customer_id": SKEWED_ID if row_no % 3 == 0 else choice(IDS),
            **{
                name: choice(TEXTS)
                for name in ("first_name", "last_name", "email", "phone", "city")
            },
            "state": choice(STATES),
            "date_of_birth": choice(DATES + BAD_DATES),
            "account_open_date": choice(DATES + BAD_DATES),
            "annual_income": random_number(75_000.0, 75_000.01, 1.23456789e9),
            "credit_score": random_number(700.0, 700.5, 850.0),
            "customer_satisfaction_score": random_number(3.0, 1e-7),
        }
        for row_no in rng.sample(range(-50, 10**12), 150)
    ]
    customers += [
        {"row_no": -99, "customer_id": "untyped"},
        {"row_no": -98, "customer_id": "no accounts"},
    ]
    products = [
        {
            "account_id": f"A{rng.randrange(150)}",
            "customer_id": random_customer_id(),
            "product_type": choice(TYPES),
            "balance": random_number(100.0, 0.1, 9e6),
            "open_date": choice(DATES + BAD_DATES),
            "status": choice([None, "active", " ACTIVE\n", "closed", "frozen"]),
        }
        for _ in range(200)
    ]
    products += products[:1] * 100
    products += [
        {"account_id": "A-untyped", "customer_id": "untyped"},
        {
            "account_id": "A-unowned",
            "customer_id": "ghost",
            "product_type": "investment",
        },
    ]
    digital_activity = [
        {
            "row_no": row_no,
            "customer_id": random_customer_id(),
            "avg_monthly_logins": random_number(12.5),
            "mobile_app_sessions_30d": random_number(12.5, 37.5, 25.0),
            "online_transactions_30d": random_number(),
            "preferred_channel": choice(
                [
                    None,
                    " ",
                    "Unknown",
                    "branch",
                    " PHONE",
                    "online",
                    "mobile\xa0",
                    "kiosk",
                ]
            ),
        }
        for row_no in rng.sample(range(1000), 120)
    ]
    scores = [
        {
            "customer_id": choice(
                [None, random_customer_id(), random_customer_id(), random_customer_id()]
            ),
            "adoption_probability": score,
        }
        for score in rng.choices(
            [None, 0.5, 0.5, 0.5, -0.25, 1.5, *(step / 40 for step in range(41))],
            k=1500,
        )
    ]
    events = [
        {
            "transaction_id": f"T{index}",
            "event_time": MIDNIGHT
            + dt.timedelta(days=choice([0, 1]), microseconds=choice([-1, 0, 1])),
            "email": choice(TEXTS),
            "memo": choice([None, None, choice(TEXTS)]),
            **{name: random_number(rng.random()) for name in FRAUD_EVENTS.numeric[:-1]},
            **{name: choice(STATES) for name in FRAUD_EVENTS.categorical},
            "is_fraud": choice([None, 0, 1]),
        }
        for index in range(60)
    ]
    loans = [
        {
            "loan_id": loan_id,
            "days_to_early_default": random_number(365.0),
            "default_flag": choice([None, 0, 1]),
        }
        for loan_id in IDS
    ]
    return {
        "bank_customers": customers,
        "bank_products": products,
        "digital_activity": digital_activity,
        "train_labels": [
            {"customer_id": customer_id, "adopted_new_product": choice([0, 1])}
            for customer_id in [*IDS[30:], "ghost"]
        ],
        "eval_ids": [
            {"customer_id": customer_id}
            for customer_id in [*IDS[:40], *IDS[-4:], "ghost", "untyped"]
        ],
        "campaign_scores": [
            *scores,
            {"customer_id": "untyped", "adoption_probability": 2.0},
        ],
        "fraud_events": events + events[:1] * 30,
        "loan_book": loans + loans[:1] * 20,
        **_make_upload_tables(rng),
    }


def _make_upload_tables(rng):
    required_ids = {
        task: IDS[:40] if task is TASKS[0] else [f"{task.prefix}{n}" for n in range(40)]
        for task in TASKS
    }
    outcomes = [
        {
            "entity_id": entity_id,
            "task": task.name,
            "label": int(rng.random() < 0.35),
            "amount": (
                rng.choice([None, 0.0, 365.0, 17.25]) if task.amount_column else None
            ),
        }
        for task, entity_ids in required_ids.items()
        for entity_id in entity_ids
    ]

    def make_rows(task):
        flags = ["0", "1", "0.9", "1.9", "-0.5", "1e0"]
        num_columns = len(task.required_columns)
        return [
            [entity_id, str(rng.randrange(-2, 12) / 10), rng.choice(flags)][
                :num_columns
            ]
            for entity_id in required_ids[task]
        ]

    uploads = {
        path: ("a", ["1"])
        for path in ("loose.csv", "/rooted.csv", "deep/x/loan_default.csv")
    }
    for task in TASKS:
        columns, valid_rows = list(task.required_columns), make_rows(task)
        edge_case_values = [
            "",
            "NA",
            '"NaN"',
            " NA",
            "inf",
            "1e999",
            "7d",
            "0x10",
            "45%",
            '"1,5"',
            "2",
            "-1",
            "yes",
            ".",
            "\t1",
        ]
        contents_by_team = {
            "plain": (columns, valid_rows),
            "twin": (columns, valid_rows),
            ".hidden": (columns, valid_rows),
            "Équipe 1": (
                [f'"{name}"' for name in ["note", *reversed(columns), columns[1]]],
                [
                    [
                        '"a ""b"", c"',
                        *(f'" {field} "' for field in reversed(row[1:])),
                        row[0],
                        "x",
                    ]
                    for row in make_rows(task)
                ],
            ),
            "repeats": (
                columns,
                [
                    *make_rows(task),
                    *[valid_rows[0]] * 40,
                    [""],
                    ["  "],
                    ["extra", "1", "1"],
                    ["NA", "1", "1"],
                ],
            ),
            "flat": (columns, [[row[0], "+.5", *row[2:]] for row in valid_rows]),
            "gaps": (
                columns,
                [[f" {valid_rows[0][0]}", *valid_rows[0][1:]], *valid_rows[3:]],
            ),
            "junk": (
                columns,
                [
                    *valid_rows,
                    ["short"],
                    *([valid_rows[0][0], value, value] for value in edge_case_values),
                ],
            ),
            "headless": (columns[1:], valid_rows),
            "no lines": (columns, []),
        }
        for team, (header, lines) in contents_by_team.items():
            uploads[f"{team}/{task.name}.csv"] = (
                ",".join(header),
                [",".join(line) for line in lines],
            )
    uploads["empty/"] = uploads["blank/loan_default.csv"] = (None, [])
    del uploads["twin/loan_default.csv"]

    line_numbers = itertools.count()
    return {
        "holdout_labels": outcomes,
        "submission_files": [
            {"file_path": path, "header_text": header}
            for path, (header, _) in uploads.items()
        ],
        "submission_lines": [
            {"line_no": next(line_numbers), "file_path": path, "line_text": line}
            for path, (_, lines) in uploads.items()
            for line in lines
        ],
    }
