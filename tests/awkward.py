"""A small synthetic dataset in which nearly every row is an edge case.

All data is generated for the tests, including the deliberately corrupted JSON. Values are drawn
from low-cardinality domains, so ties, duplicates, collisions and boundary values are frequent.
The data is also skewed: the first value of each domain is drawn for about a third of the rows.
"""

import json
import random
from datetime import timedelta

from tests.models.values import to_millis
from tests.support import START, write_tables

CLIENTS = ["a", "a#b", "A", " a", "é", "e\u0301", "", "x/y=z", "😀", "\uffff"]
EVENT_IDS = ["b#c", "c", "c", "c", "", *(f"e{i}" for i in range(40))]
ACCOUNTS = [f'"k{i}"' for i in range(30)] + ["7", "null", '""']
CUSTOMERS = [f'"k{i}"' for i in range(25, 70)] + ["7", '""']
AMOUNTS = (
    '10 1.005 -2.675 0 -0.0 1e2 1.5E-2 0.004 250.5 999999999999.994 1e12 1e400 "5" null'
).split()
SCORES = '750 750.0 7.5e2 0 1000 1001 -1 99.5 "750" true 12345678901234567890'.split()
TIMESTAMPS = [
    "2024-12-10T00:00:00Z",
    "2024-12-11T00:00:00Z",
    "2024-12-11T03:00:00+03:00",
    "2024-12-10T23:59:59.9999999Z",
    "2024-11-08T00:00:00Z",
    "2024-11-07T23:59:59.999999999Z",
    "2024-11-08T12:00:00+23:59",
    "2024-02-29T12:00:00.5-00:30",
    "2024-12-20T00:00:00.999000001Z",
    "2024-12-20T00:00:00.999Z",
    "2025-01-20T00:00:00Z",
    "1969-12-31T23:59:59.9995Z",
]
INVALID_TIMESTAMPS = [
    "2023-02-29T00:00:00Z",
    "2024-12-10t00:00:00z",
    "2024-12-10T24:00:00Z",
    "2024-12-10T23:59:60Z",
    "2024-12-10T00:00:00",
    "2024-12-10T00:00:00Z\n",
    "2024-12-10",
    "２０２４-12-10",
    "",
]
MIXED_JSON_VALUES = [
    *'null true 1 1.0 -0.0 0 "1" "x" [] {} [1,2] [2,1] 1e400 "Infinity" 9007199254740993'.split(),
    "9007199254740992",
    '{"p":1,"q":[null,{"r/~":"}{"}]}',
    '{"q":[null,{"r\\u002f~":"}{"}], "p":1.0}',
    '"quote \\" and backslash \\\\"',
    '"e400 1e400"',
]


def _to_json_strings(*texts):
    return [json.dumps(text) for text in texts]


FIELDS = {
    "TRANSACTION_AUTHORIZED": {
        "transaction_id": _to_json_strings(*(f"t{i}" for i in range(60))),
        "account_id": ACCOUNTS,
        "amount": AMOUNTS,
        "transaction_type": _to_json_strings(
            "DEBIT", "CREDIT", "DEBIT", "CREDIT", "debit"
        ),
        "method": _to_json_strings("CREDIT_CARD", "PIX", ""),
        "timestamp": _to_json_strings(
            *TIMESTAMPS, *TIMESTAMPS, *TIMESTAMPS, *INVALID_TIMESTAMPS
        ),
    },
    "ACCOUNT_CREATED": {"account_id": ACCOUNTS, "customer_id": CUSTOMERS},
    "CARD_ISSUED": {
        "card_id": _to_json_strings(*(f"card{i}" for i in range(20))) + ["1"],
        "account_id": ACCOUNTS,
        "digits": _to_json_strings("1234", "1234\n", "12345", "١٢٣٤"),
    },
    "CREDIT_ANALYSIS_APPROVED": {
        "customer_id": CUSTOMERS,
        "approved_limit": AMOUNTS,
        "risk_score": SCORES,
        "product_type": _to_json_strings("CREDIT_CARD", "CREDIT_CARD", "MORTGAGE"),
    },
    "it's ${odd}": {
        "id": _to_json_strings("x", "😀😀", "abc"),
        "ID": ["true", "1"],
        "a.b `c`": SCORES,
        "x/y~": ['["2024-02-29"]', '["2023-02-29", 1, "2024-2-9"]', "[]", '"2024"'],
        "": MIXED_JSON_VALUES,
    },
    "beat": {},
}
SCHEMAS = {
    "TRANSACTION_AUTHORIZED": {
        "type": "object",
        "required": ["amount"],
        "properties": {
            "amount": {"type": "number"},
            "transaction_type": {"type": "string", "enum": ["CREDIT", "DEBIT"]},
            "timestamp": {"type": "string", "format": "date-time"},
        },
    },
    "ACCOUNT_CREATED": {"anyOf": [{"required": ["account_id"]}, {"type": "array"}]},
    "CARD_ISSUED": {
        "properties": {"digits": {"type": ["string", "null"], "pattern": r"^\d{4}$"}}
    },
    "CREDIT_ANALYSIS_APPROVED": {
        "properties": {
            "risk_score": {
                "type": "integer",
                "allOf": [{"minimum": 0}, {"maximum": 1000}],
            }
        }
    },
    "it's ${odd}": {
        "additionalProperties": False,
        "properties": {
            "id": {"type": "string", "maxLength": 2},
            "ID": {"type": "boolean"},
            "a.b `c`": {"type": "integer"},
            "x/y~": {
                "items": {"allOf": [{"format": "date"}, {"format": "date"}]},
                "minItems": 1,
            },
            "": {"not": {"enum": [None, [1, 2], {"p": 1, "q": [None, {"r/~": "}{"}]}]}},
        },
    },
    "beat": True,
    "unused": False,
}
UNKNOWN_TYPES = ["", " beat ", "BEAT", "béat", "card_issued_v2", "fresh"]
ERROR_CODES = ["Throttling", "NetworkTimeout", "throttling", "AccessDenied", "", None]
CORRUPTIONS = [
    lambda text: text[:-1],
    lambda text: text + " ok",
    lambda text: f"{text},{text}",
    lambda text: f"{text}] [",
    lambda text: "\u00a0" + text,
    lambda text: text.replace('"', "'"),
    lambda text: text[:-1] + ',"n":NaN}',
    lambda text: text[:-1] + ',"n":01}',
    lambda text: f"[{text}]",
    lambda text: json.dumps(text),
    lambda text: "null",
    lambda text: "",
]


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def one_of(self, options):
        options = list(options)
        return options[0] if self.chance(0.3) else self.random.choice(options)

    def chance(self, probability):
        return self.random.random() < probability

    def with_copies(self, rows):
        rows = rows + self.random.sample(rows, len(rows) // 10) + rows[:1] * 20
        self.random.shuffle(rows)
        return rows

    def json_object(self, fields, missing_rate=0.03):
        """Build a JSON object from serialized values, randomly omitting or duplicating keys."""
        pairs = [
            f"{json.dumps(name)}:{text}"
            for name, text in fields.items()
            if not self.chance(missing_rate)
        ]
        self.random.shuffle(pairs)
        if fields and self.chance(0.1):
            pairs.insert(0, f"{json.dumps(self.random.choice(list(fields)))} : false")
        return "{" + ",".join(pairs) + "}"

    def damaged(self, text, probability):
        return (
            self.random.choice(CORRUPTIONS)(text) if self.chance(probability) else text
        )

    def payload(self, event_type):
        fields = {
            name: self.one_of(values)
            for name, values in FIELDS.get(event_type, {}).items()
        }
        if self.chance(0.3):
            fields[self.one_of(["memo", "Amount", "a/b"])] = self.random.choice(
                MIXED_JSON_VALUES
            )
        return self.damaged(self.json_object(fields), 0.1)

    def near(self, day_offsets, step_seconds=30):
        """Return a timestamp on a coarse grid, so that ties and exact intervals are common."""
        return START + timedelta(
            days=self.one_of(day_offsets),
            seconds=step_seconds * self.random.randrange(-12, 12),
            microseconds=self.one_of([0, 0, 0, 1, 999]),
        )

    def key(self, event_ids=EVENT_IDS):
        return self.one_of(CLIENTS), self.one_of(event_ids)

    def messages(self, count, day_offsets, event_ids=EVENT_IDS):
        rows = []
        for i in range(count):
            event_type = self.one_of(UNKNOWN_TYPES if self.chance(0.1) else FIELDS)
            attributes = {
                name: {"data_type": "String", "string_value": value}
                for name, value in zip(
                    ("client_id", "event_id", "event_type"),
                    (*self.key(event_ids), event_type),
                )
            }
            if self.chance(0.15):
                name = self.random.choice([*attributes, "CLIENT_ID", "😀", "\uffff"])
                attributes[name] = self.random.choice(
                    [None, {}, {"binary_value": b"\x00\xab"}]
                )
            template = self.one_of(["{}", "{}", " \t{}\r\n", "{}", "{}", "\ufeff{}"])
            body = template.format(self.payload(event_type))
            entries = list(attributes.items())
            rows.append(
                {
                    "message_id": f"m{i}",
                    "sender_id": self.one_of(["s0", "s1", ""]),
                    "sent_at": self.near(day_offsets),
                    "body": body,
                    "attributes": (
                        self.random.choice([None, []]) if self.chance(0.03) else entries
                    ),
                }
            )
        return self.with_copies(rows)

    def faults(self, message_count):
        return self.with_copies(
            [
                {
                    "message_id": f"m{i}",
                    "receive_no": attempt,
                    "callee": callee,
                    "error_code": self.one_of(ERROR_CODES),
                }
                for i in range(0, message_count + 10, 2)
                for attempt in (1, 2, 3, 4)
                for callee in ("STORE", "DLQ", "store")
                if self.chance(0.55)
            ]
        )

    def event(self, event_ids=EVENT_IDS):
        client_id, event_id = self.key(event_ids)
        event_type = self.one_of(FIELDS)
        return {
            "id": f"{client_id}#{event_id}",
            "client_id": client_id,
            "event_id": event_id,
            "event_type": event_type,
            "payload": self.payload(event_type),
            "created_at": self.one_of([*TIMESTAMPS, *TIMESTAMPS, *INVALID_TIMESTAMPS]),
        }

    def stored_events(self, count):
        events = (self.event() for _ in range(count))
        return list(
            {
                (event["client_id"], event["event_id"]): event for event in events
            }.values()
        )

    def snapshot(self, stored_events, count):
        rows_by_key = {}
        extra_events = (
            self.event([f"s{self.random.randrange(count)}"]) for _ in range(count)
        )
        for event in [*stored_events[::2], *stored_events[::6], *extra_events]:
            event_date = START - timedelta(days=self.one_of([28, 18, 27, 57, 58, 59]))
            row = {
                **{
                    name: None if name != "id" and self.chance(0.04) else value
                    for name, value in event.items()
                },
                "event_name": self.one_of(["INSERT", "MODIFY", "modify"]),
                "event_timestamp": to_millis(event_date) + self.one_of([0, 999]),
                "event_date": event_date,
                "processed_at": START,
            }
            rows_by_key[row["id"], row["event_timestamp"]] = row
        stale_only_date = START - timedelta(days=90)
        return [
            *rows_by_key.values(),
            {
                **row,
                "event_timestamp": to_millis(stale_only_date),
                "event_date": stale_only_date,
            },
        ]

    def image(self, event):
        extra_values = [
            '{"N":"1.50"}',
            '{"BOOL":false}',
            '{"NULL":true}',
            '{"SS":["x","y"]}',
            '{"M":{"a/b":{"L":[{"B":"AA=="},{"NS":["1"]},{"M":{}},{"L":[{"L":[{"S":""}]}]},3]}}}',
            '{"S":"x","N":"1"}',
            '{"N":1}',
            '{"L":[]}',
            '"bare"',
        ]
        attributes = {
            name: json.dumps({"S": value}, ensure_ascii=False)
            for name, value in event.items()
        }
        if self.chance(0.4):
            extra_value = self.random.choice(extra_values)
            attributes[self.one_of(["fix", "fix", "~", "id", "client_id"])] = (
                extra_value
            )
        return self.json_object(attributes)

    def change(self, index):
        event = self.event(EVENT_IDS[:12])
        event_name = self.one_of(
            [
                *_to_json_strings("INSERT", "MODIFY", "MODIFY", "REMOVE", "remove"),
                "null",
            ]
        )
        millis = str(to_millis(self.near([-1, -18, -28, 0, 25], self.one_of([30, 0]))))
        body = {
            "ApproximateCreationDateTime": (
                self.random.choice(
                    [
                        "-1",
                        f"{millis}.0",
                        f'"{millis}"',
                        "253402300800000",
                        "253402300799999",
                        "0",
                    ]
                )
                if self.chance(0.05)
                else millis
            ),
            "Keys": json.dumps({"id": {"S": event["id"]}}),
        }
        if event_name != '"REMOVE"' or self.chance(0.3):
            body["NewImage"] = self.image(event)
        if event_name != '"INSERT"':
            body["OldImage"] = self.image(
                {**event, "payload": self.payload(event["event_type"])}
            )
        record = self.json_object(
            {"eventName": event_name, "dynamodb": self.json_object(body)}
        )
        # Only one record has a null ID: changes that tie on every sort key have no defined order.
        change_id = json.dumps(f"{self.random.random()}" if index else None)
        return self.damaged(f'{{"eventID":{change_id},{record[1:]}', 0.06)

    def lines(self, count):
        records = self.with_copies([self.change(i) for i in range(count)])
        texts = [
            "",
            " \t",
            "junk } {",
            '"open }{',
            '{"a":"\\\\"}{"b":"\\"}{"}',
            "[{}{}]",
        ]
        while records:
            batch = [
                records.pop()
                for _ in range(min(len(records), self.one_of([1, 1, 1, 2, 5])))
            ]
            texts.append(self.one_of(["", " \t", "\n", "\r\n", "\r"]).join(batch))
        return [
            {
                "line_id": i,
                "file_name": f"f{i % 7}",
                "arrived_at": self.near([-1, -6, 25, 54] if i else [-9]),
                "line_text": text,
            }
            for i, text in enumerate(texts)
        ]

    def log(self, count):
        rows = []
        for i in range(count):
            client_id, event_id = self.key(EVENT_IDS[:12])
            fields = {
                "msg": self.one_of(
                    _to_json_strings(*["message processed"] * 9, "Message processed")
                ),
                "message_id": self.one_of(
                    [*_to_json_strings(*(f"m{j}" for j in range(60))), "5"]
                ),
                "client_id": json.dumps(client_id),
                "event_id": json.dumps(event_id),
                "event_type": self.one_of([*_to_json_strings("beat", "Beat"), "null"]),
                "status": self.one_of(_to_json_strings("FAILED", "SUCCESS")),
                "processing_decision": self.one_of(
                    [*_to_json_strings("RETRY", "ACK", "ACK", "TO_DLQ", ""), "1"]
                ),
                "duration_ms": self.one_of(
                    [*map(str, range(20)), "-1", "5.0", "1e1", '"5"', str(2**63)]
                ),
                "error": self.one_of(
                    [
                        "null",
                        *_to_json_strings(
                            f"refused after {i} tries", f"no contract 'x{i}'"
                        ),
                    ]
                ),
                "is_idempotency_error": self.one_of(["false", "true", '"true"', "1"]),
                "is_retryable": self.one_of(["true", "null"]),
                "sent_to_dlq": self.one_of(["true", "false"]),
                "error_sending_to_dlq": self.one_of(["null", '""', "true"]),
            }
            rows.append(
                {
                    "entry_id": i,
                    "logged_at": self.near(
                        [-1, -1, -2, -9, -20], self.one_of([30, 300])
                    ),
                    "line_text": self.damaged(self.json_object(fields), 0.05),
                }
            )
        return self.with_copies(rows)


def _make_contract_files():
    def make_contract(event_type, schema):
        return {"event_type": event_type, "schema": schema}

    reordered_schema = dict(reversed(SCHEMAS["TRANSACTION_AUTHORIZED"].items()))
    files = {
        "b": [
            make_contract("CARD_ISSUED", {"type": "money"}),
            make_contract("CARD_ISSUED", {"required": ["digits"]}),
        ],
        "a": [
            make_contract("CARD_ISSUED", {"maxProperties": 3}),
            make_contract("TRANSACTION_AUTHORIZED", reordered_schema),
        ],
        "c": [
            make_contract("fresh", None),
            make_contract("fresh", {"type": "object"}),
            make_contract("", {}),
            make_contract("beat", False),
        ],
        "d": make_contract("beat", False),
        "e": [],
        "f": [[make_contract("beat", False)], make_contract("beat", False)],
    }
    texts = {name: json.dumps(content, indent=2) for name, content in files.items()}
    texts["g"] = json.dumps([make_contract("beat", False)]) + "]"
    return [
        {"file_name": name, "loaded_at": START, "file_text": text}
        for name, text in texts.items()
    ]


def write_edge_case_tables(folder, seed=1):
    generator = _EdgeCaseGenerator(seed)
    stored_events = generator.stored_events(260)
    return write_tables(
        folder,
        queue_messages=generator.messages(700, [3, 0, 5]),
        dead_letter_messages=generator.messages(150, [-1, -2], EVENT_IDS[:12]),
        call_faults=generator.faults(700),
        event_contracts=[
            {"event_type": name, "schema_json": json.dumps(schema)}
            for name, schema in SCHEMAS.items()
        ],
        contract_files=_make_contract_files(),
        stored_events=stored_events,
        change_lines=generator.lines(600),
        silver_snapshot=generator.snapshot(stored_events, 800),
        handler_logs=generator.log(800),
    )
