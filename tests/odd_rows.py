"""A small synthetic export of edge-case rows, including intentionally malformed records.

Values are sampled from short lists, so nulls, ties, duplicates and boundary timestamps often occur together.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.support import envelope

_ABSENT = object()

_CAMPAIGNS = [
    "c1",
    "c2",
    "c3",
    "0000000005",
    "00000028e1",
    "C1",
    " c1",
    "",
    "é😀",
    "a b+%20",
]
_RECIPIENTS = ["e1", "e2", "e3", "E1", "", "😀", "～"]
_AUDIENCES = ["l1", "l2", "", None, _ABSENT]
_UNPARSEABLE_VALUES = ["", "n/a", None, _ABSENT, {}, [1]]
_BASE_TIMESTAMPS = [
    datetime(2024, 2, 29, 12),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 23, 45),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 31, 23, 59, 50),
    datetime(2025, 5, 1),
    datetime(2025, 5, 31, 23, 59, 59, 999_999),
    datetime(2025, 6, 30, 23, 30),
    datetime(2025, 7, 14, 23, 30),
    datetime(2029, 1, 1),
]
_OFFSET_SECONDS = [
    0,
    0,
    0,
    5,
    10,
    10.000001,
    20,
    1800,
    3600.000001,
    86_400,
    86_400.5,
    14 * 86_400,
]
_ARRIVAL_TIMES = [
    datetime(2024, 12, 5),
    datetime(2025, 3, 31, 23, 59, 59),
    datetime(2025, 4, 1),
    datetime(2025, 6, 2),
]
_INVALID_ENVELOPES = [
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    '{"_airbyte_data":null}',
    '{"_airbyte_data":[{"id":"c1"}]}',
]
_INVALID_JSON = [
    "",
    " \t",
    "<html>",
    '{"_airbyte_data":{"id":',
    '{"a":1} x',
    '{"a":1}{"a":2}',
    '{"a":1}]',
    "1,2",
]
_MAY = "20250501T000000-20250531T235959"
_JUNE = "20250601T000000-20250630T235959"


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def fields(self, **choices: list) -> dict:
        sampled = [(name, self.pick(values)) for name, values in choices.items()]
        self.random.shuffle(sampled)
        return {name: value for name, value in sampled if value is not _ABSENT}

    def mostly(self, *valid_values: object) -> list:
        return [*valid_values] * (24 // len(valid_values)) + _UNPARSEABLE_VALUES

    def time(self, arrived_at: datetime = datetime.max) -> str:
        base_time = self.pick(
            _BASE_TIMESTAMPS[:5] if arrived_at < _ARRIVAL_TIMES[2] else _BASE_TIMESTAMPS
        )
        return (
            base_time + timedelta(seconds=self.pick(_OFFSET_SECONDS))
        ).isoformat() + self.pick(["+00:00", "Z", "-05:00", ""])

    def campaign(self, arrived_at: datetime) -> dict:
        counts = self.mostly(0, 3, "12", 2.5)
        flags = self.mostly(True, False, "true")
        amounts = self.mostly(0, 2.5, -2.5, 10.005, "7.25")
        ecommerce = self.fields(
            total_orders=counts, total_revenue=amounts, total_spent=amounts
        )
        report = self.fields(
            opens=counts,
            unique_opens=counts,
            clicks=counts,
            open_rate=self.mostly(0, 0.25, "0.5", 1, 7),
            ecommerce=self.mostly(ecommerce),
        )
        indices = [0, 1, -1, 9, "1", None, _ABSENT]
        combinations = [
            self.fields(
                id=["k1", "k2", None],
                recipients=counts,
                subject_line=indices,
                from_name=indices,
            )
            for _ in range(2)
        ]
        ab_test = self.fields(
            combinations=[combinations, [*combinations, None, 5], [], "none"],
            subject_lines=[["Hi ", None], ["Hi", 2], "Hi"],
            from_names=[["Ann", "Bo"], _ABSENT],
            winning_combination_id=["k1", None],
        )
        return self.fields(
            id=[*_CAMPAIGNS, 42, None, _ABSENT],
            status=["sent"] * 6 + ["save", "Sent", None],
            create_time=self.mostly(self.time(arrived_at))
            + ["2025-02-30T00:00:00+00:00"],
            send_time=self.mostly(self.time()),
            emails_sent=counts,
            resendable=flags,
            delivery_status=self.mostly(
                self.fields(enabled=flags, status=["delivered", _ABSENT])
            ),
            recipients=self.mostly(
                self.fields(list_id=_AUDIENCES, list_name=["News ", "news 📰", None])
            ),
            report_summary=self.mostly(report),
            settings=self.mostly(
                self.fields(
                    title=["", "T"],
                    subject_line=["Hello, 世界!", None],
                    extra=[1, _ABSENT],
                )
            ),
            tracking=self.mostly(self.fields(opens=flags, html_clicks=flags)),
            variate_settings=[ab_test, ab_test, None, _ABSENT],
        )

    def activity(self, arrived_at: datetime = datetime.max) -> dict:
        return self.fields(
            campaign_id=[*_CAMPAIGNS[1:], *["c1"] * 10, "never synced", 42, None],
            email_id=[*_RECIPIENTS, *["e1"] * 7, None],
            email_address=["a@One.example", "a@b@ one.example ", "nobody", "x@ ", None],
            action=["open"] * 4 + ["click"] * 6 + ["bounce", "Open", "forward", None],
            timestamp=self.mostly(self.time(arrived_at)),
            url=[
                "https://a.example/1?x#y",
                "https://a.example/1#y?x",
                "https://a.example/2",
                "?q",
                "",
                None,
                _ABSENT,
            ],
            ip=[f"192.0.2.{self.random.randrange(4000)}", "", None],
            list_id=_AUDIENCES,
            list_is_active=self.mostly(True, "false"),
        )

    def other(self, arrived_at: datetime) -> dict:
        nested = self.fields(
            a=[1, 1.5, {"b": [[], [1, "1"], {"": None}]}], when=[self.time(), None]
        )
        return self.fields(details=[nested, [nested, nested], "text", None]) | {
            "details.a": 1,
            'It\'s "odd"?': True,
        }

    def stage(
        self, payload_factory, n_records: int, **extra_columns: list
    ) -> list[dict]:
        rows: list[dict] = []
        for text in [None] * n_records + _INVALID_ENVELOPES + _INVALID_JSON:
            arrived_at = self.pick(_ARRIVAL_TIMES)
            if text is None and rows and self.random.random() < 0.2:
                original_row = self.pick(rows)
                arrived_at = max(arrived_at, original_row["arrived_at"])
                resync_metadata = self.pick(
                    [{}, {"_airbyte_meta": {"sync_id": 9, "changes": [1]}}]
                )
                duplicate = json.loads(original_row["json_data"]) | resync_metadata
                text = json.dumps(duplicate, sort_keys=True, separators=(" , ", " : "))
            elif text is None:
                epoch_ms = (
                    self.pick(_BASE_TIMESTAMPS) - datetime(1970, 1, 1)
                ) // timedelta(milliseconds=1)
                record = payload_factory(arrived_at)
                extracted_at = self.pick([epoch_ms] * 5 + [None])
                text = envelope(
                    record, extracted_at, sync_id=self.pick([1, 2, "3", None])
                )
            row = {
                "file_path": self.pick(["sync/a.jsonl", "b.jsonl"]),
                "arrived_at": arrived_at,
                "json_data": text,
            }
            rows.append(row | self.fields(**extra_columns))
        line_ids = self.random.sample(range(-50, 10 * n_records), len(rows))
        return [row | {"line_id": line_id} for row, line_id in zip(rows, line_ids)]

    def landing(self, staged_rows: list[dict]) -> list[dict]:
        payloads = [
            json.loads(row["json_data"])["_airbyte_data"] for row in staged_rows[:30]
        ]
        emails = [
            payload | {"activity": [payload, self.activity(), None]}
            for payload in payloads
        ]
        campaign_list = {
            "campaigns": [
                *(
                    {"id": campaign_id}
                    for campaign_id in ("c1", "c1", "c2", "c3", 5, None)
                ),
                None,
                3,
            ]
        }
        files = {
            f"data/campaign/campaigns{_JUNE}.json": json.dumps(
                campaign_list | {"total_items": "8"}, indent=2
            ),
            f"data/campaign/campaigns{_JUNE}_2.json": json.dumps(
                [campaign_list, [campaign_list], None, {"campaigns": {}}]
            ),
            f"data/campaign/campaigns{_MAY}.json": "",
            f"data/campaign/campaigns{_MAY} (copy).json": json.dumps(campaign_list),
            f"data/campaign/old/campaigns{_MAY}.json": json.dumps(campaign_list),
            "data/campaign/campaigns-unnamed.json": json.dumps(campaign_list),
            "data/campaign/none.json": "[]",
            "data/campaign/null.json": "null",
            f"data/email/emailcampaignc1_{_JUNE}.json": json.dumps(
                {"emails": [*emails, None, {"activity": 1}]}
            ),
            f"data/email/emailcampaignc2_{_JUNE}.json": " \n",
            f"data/email/emailcampaignc3_{_JUNE}.json": "",
            f"data/email/emailcampaignc1_{_MAY}.json": '[{"emails":[]}] trailing',
            f"data/email/emailcampaignc2_{_MAY}.JSON": "{}",
            "data/email/é 😀+%20.json": json.dumps(
                [{"emails": emails[:3]}, {"emails": emails[:3]}]
            ),
            "data/emails/x.json": "{}",
            "data/run_logs.csv": 'log_time,log_item,log_description\r\n2024-05-02 08:00:01,Error,"a,\r\nb"\r\n',
            "data/run_logs.csv.bak": "x",
            "top.json": '"text"',
        }
        return [
            {"file_path": path, "modified_at": _ARRIVAL_TIMES[0], "file_text": text}
            for path, text in files.items()
        ]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every export table, keyed by table name."""
    generator = _RowGenerator(seed)
    timestamps = [*_BASE_TIMESTAMPS[:4], _BASE_TIMESTAMPS[6], None]
    texts = [
        "",
        " ",
        "a",
        "é",
        'say "a,b"\r\nback\\',
        "\r",
        "File created",
        "File overwritten",
        None,
    ]
    activity = generator.stage(
        generator.activity, 900, fetched_for=["c1", "c2", "gone", None]
    )
    manual_json = [
        envelope(generator.campaign(datetime.max) | generator.activity())
        for _ in range(10)
    ] + [None, "", "{", "null"]
    action_codes = [
        *"get create overwrite error error wait timeout copy delete extract Get".split(),
        None,
    ]
    log_items = ["Error", "Error", "API call", "Wait", "", None]
    multiline_row = {
        "line_id": 999,
        "file_path": "u",
        "arrived_at": _ARRIVAL_TIMES[0],
        "json_data": "[\n]",
    }
    rows_by_table = {
        "stage_campaigns": generator.stage(generator.campaign, 120),
        "stage_email_activity": activity,
        "stage_others": generator.stage(
            generator.other, 30, entity=["lists", "reports", "campaigns", "Lists"]
        )
        + [multiline_row | {"entity": "unsubscribes"}],
        "landing_files": generator.landing(activity),
        "run_log": [
            generator.fields(
                log_time=timestamps, log_item=log_items, log_description=texts
            )
            for _ in range(150)
        ],
        "extract_actions": [
            generator.fields(
                action_time=timestamps,
                action_code=action_codes,
                target_path=texts,
                error_text=texts,
            )
            | generator.fields(waited_seconds=[5, None])
            for _ in range(80)
        ],
        "manual_records": [
            generator.fields(
                entity=["campaigns", "email_activity", "lists", None],
                json_text=manual_json,
            )
            | {"record_id": n}
            for n in range(60)
        ],
    }
    for line_id in range(1000, 1030):
        unsubscribe_json = envelope(
            generator.fields(
                campaign_id=[*_CAMPAIGNS, "never synced", None],
                email_id=["e2", "", "😀", None],
            )
        )
        line = {
            "line_id": line_id,
            "file_path": "sync/a.jsonl",
            "json_data": unsubscribe_json,
        }
        rows_by_table["stage_others"].append(
            line
            | generator.fields(
                entity=["unsubscribes", "list_members"], arrived_at=_ARRIVAL_TIMES
            )
        )
    paths = [
        f"data/{name}"
        for name in (
            "email/a.json",
            "email/_a.json",
            "campaign/.a.json",
            "email/old/a.json",
        )
    ]
    paths += [
        f"data/email/{n}.{extension}"
        for n in range(9)
        for extension in ("json", "JSON")
    ]
    file_contents = [
        "",
        "[",
        "[]",
        "null",
        '{"total_items": "3"}',
        '[{"total_items": 1}, [2], null]',
    ]
    writes = [
        generator.fields(
            file_path=paths, modified_at=_ARRIVAL_TIMES, file_text=file_contents
        )
        for _ in range(90)
    ]
    return rows_by_table | {
        "landing_writes": [write | {"write_id": n} for n, write in enumerate(writes)]
    }
