"""Random edge-case tables that conform to the source schemas. All data is synthetic.

The data is skewed: a third of the rows belong to one case. Timestamps cluster around the jobs'
time boundaries and a daylight-saving gap, so ties and exact boundary matches are common.
"""

import json
from datetime import datetime, timedelta
from random import Random

from caserelay.functions.cases import CATEGORY_LEVELS
from tests import rows
from tests.rows import uid

NUM_CASES = 120
ANCHOR_TIMES = (
    datetime(2024, 1, 25),
    datetime(2024, 1, 31, 23, 45),
    datetime(2024, 2, 1),
    datetime(2024, 3, 10, 2),
)
OFFSET_SECONDS = (
    -3600,
    -900,
    -60,
    -0.001,
    0,
    0,
    0.001,
    10,
    60,
    60.001,
    120,
    900,
    900.001,
    3600,
)
TEXTS = (
    "",
    " ",
    "a&b<c]]>d>",
    "ไฟดับ 🙂",
    'say "x"\\\n',
    "\x01\x1f\x0b",
    "\\u001F",
    "%s {0}",
)
STATUSES = ("OPEN", "OPEN", "CLOSED", "open", "", "WAITING")
RUN_STATUSES = ("IN_PROGRESS", "COMPLETE", "COMPLETE", "ERROR", "e" * 21)
CASE_NUMBER_PREFIXES = (
    "C",
    "C",
    "C",
    "C",
    "C24",
    "C_",
    "C77",
    'C"ก&',
    "c",
    " C",
    "С",
    "🙂24",
    "R",
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    gen = _RowGenerator(seed)
    categories = [gen.category(level, n) for level in CATEGORY_LEVELS for n in range(6)]
    return {
        "voc_master": [gen.case(n) for n in range(NUM_CASES)],
        "voc_detail": [gen.detail(n) for n in range(150)],
        "voc_tracking": [gen.note(n) for n in range(400)],
        "voc_mapping": [gen.mapping(n) for n in range(25)],
        "voc_status": [gen.status(n) for n in range(6)],
        "voc_categories": categories,
        "voc_type_change_request": [gen.request(n) for n in range(80)],
        "case_changes": gen.repeated([gen.change(n) for n in range(450)]),
        "queue_messages": [gen.message(n) for n in range(300)],
        "delivery_attempts": gen.repeated([gen.attempt(n) for n in range(450)]),
        "job_records": [gen.job(n) for n in range(0, 40, 2)],
        "job_requests": [gen.call(n) for n in range(200)],
    }


class _RowGenerator(Random):
    def one(self, *options):
        return self.choice(options)

    def maybe(self, value):
        return None if self.random() < 0.15 else value

    def repeated(self, records: list[dict]) -> list[dict]:
        with_duplicates = records + self.choices(records, k=60) + [records[0]] * 40
        return self.sample(with_duplicates, len(with_duplicates))

    def time(self) -> datetime:
        return self.choice(ANCHOR_TIMES) + timedelta(
            seconds=self.choice(OFFSET_SECONDS)
        )

    def owner(self) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(NUM_CASES + 15)

    def number(self) -> str:
        return f"{self.choice(CASE_NUMBER_PREFIXES)}{self.randrange(99)}{self.one('', '', '', '<', '๕')}"

    def path(self, key_template: str = "{}", choices=(0, 0, 0, 0, 1, 1, 2, 9)) -> dict:
        return {
            key_template.format(level): self.maybe(f"{level}-{self.choice(choices)}")
            for level in CATEGORY_LEVELS
        }

    def case(self, n: int) -> dict:
        main_case_id = self.one(None, uid(self.owner()), uid(n + 1), uid(n ^ 1))
        return rows.case(
            n,
            voc_no=self.number() if n else "C3",
            status=self.choice(STATUSES),
            created_at=self.time(),
            updated_at=self.time(),
            is_deleted=self.one(True, False, None),
            main_voc_master_id=main_case_id if n else None,
            source_complaint_id=self.one(None, None, None, uid(self.owner())),
            run_date=self.maybe(self.time()),
            run_status=self.maybe(self.choice(RUN_STATUSES)),
            **self.path(),
        )

    def detail(self, n: int) -> dict:
        contact_id = self.randrange(150)
        return rows.detail(
            n,
            self.owner(),
            phone=self.maybe(
                self.one(f"0{contact_id}", f"0-{contact_id}", "000", "-", "๑๒")
            ),
            email=self.maybe(
                self.one(f"é{contact_id}@x", f" É{contact_id}@X", " ", " A@x", "a@X")
            ),
            meter_number=self.maybe(self.one(f"0{contact_id}", "")),
            details=self.maybe(self.choice(TEXTS)),
            severity_level=self.maybe(self.randint(1, 5)),
            completed_date=self.maybe(self.time()),
        )

    def note(self, n: int) -> dict:
        timestamps = {"created_at": self.time(), "updated_at": self.time()}
        text_fields = {"status": self.choice(STATUSES), "detail": self.choice(TEXTS)}
        return rows.note(n, self.owner(), **timestamps, **text_fields)

    def mapping(self, n: int) -> dict:
        names = {
            f"{level}_name": self.maybe(self.choice(TEXTS)) for level in CATEGORY_LEVELS
        }
        code = self.maybe(self.one("A", "B", "", "<"))
        ids = self.path("{}_id", (0, 0, 1))
        return rows.mapping(
            n, cc_code=code, updated_at=self.maybe(self.time()), **ids, **names
        )

    def status(self, n: int) -> dict:
        return rows.status(
            n, status_en=self.choice(STATUSES), cc_maping=self.one("X", "", None)
        )

    def category(self, level: str, n: int) -> dict:
        parent_level = CATEGORY_LEVELS[CATEGORY_LEVELS.index(level) - 1]
        keys = {
            "id": f"{level}-{n}",
            "kind": level,
            "parent_id": f"{parent_level}-0" if n < 2 else None,
        }
        return {
            **keys,
            "code": str(n),
            "name": "",
            "is_active": n == 0,
            "sort_order": 0,
        }

    def request(self, n: int) -> dict:
        new_ids = self.path("new_{}_id", (0, 0, 1))
        new_ids |= {"new_request_type_id": "request_type-0", "new_topic_id": "topic-0"}
        approval = self.one({"status": "REJECTED"}, {}) | {
            "approved_at": self.maybe(self.time())
        }
        return rows.request(
            n, self.owner(), **self.path("current_{}_id"), **new_ids, **approval
        )

    def change(self, n: int) -> dict:
        op = self.one(
            "INSERT",
            "INSERT",
            "UPDATE",
            "UPDATE",
            "UPDATE",
            "DELETE",
            "REKEY",
            "update",
        )
        case_index = (
            self.randrange(NUM_CASES - 20, NUM_CASES + 90)
            if op == "REKEY"
            else self.owner()
        )
        return {
            "change_id": n,
            "received_at": self.time(),
            "op": op,
            "id": self.maybe(uid(case_index)),
            "old_id": self.maybe(uid(self.owner())),
            "voc_no": self.maybe(
                self.one("C1", "C1", self.number(), "C" + "🙂" * 14, "C" * 16)
            ),
            "status": self.maybe(
                self.one("OPEN", "OPEN", "OPEN", "", "s" * 50, "s" * 51)
            ),
            "created_at": self.maybe(self.time()),
            "updated_at": self.maybe(self.time()),
            "is_deleted": self.one(True, None),
            "omitted": self.one(
                None, [], ["is_deleted", None], ["created_at", "updated_at", "id"]
            ),
            **self.one({}, self.path()),
        }

    def message(self, n: int) -> dict:
        case_id = uid(self.owner())
        valid_json = json.dumps({"vocMasterId": case_id, "vocNo": self.number()})
        edge_case_id = self.one(
            case_id.upper(), f"{case_id}\n", f" {case_id}", "", None, 7, True
        )
        payload = self.one(
            *[valid_json] * 6,
            *[
                json.dumps(
                    {"meta": {"vocMasterId": uid(1)}, "vocMasterId": edge_case_id}
                )
            ]
            * 3,
            self.one(
                valid_json[:-1],
                f"{valid_json} x",
                f"[{valid_json}]",
                valid_json.replace('"', "'"),
                "",
                None,
            ),
        )
        return {"seq": n, "enqueued_at": self.time(), "payload": payload}

    def attempt(self, n: int) -> dict:
        started_at = self.time()
        return rows.attempt(
            n,
            self.owner(),
            message_seq=self.owner(),
            worker=self.one("a", "a", "b", "c"),
            started_at=started_at,
            finished_at=self.maybe(
                started_at + timedelta(seconds=self.one(0, 10, 60, 4000))
            ),
            http_status=self.maybe(self.one(199, 200, 200, 299, 300, 500)),
            reply_ms=self.maybe(self.randrange(5000)),
            response_body=self.maybe(self.choice(TEXTS)),
        )

    def job(self, n: int) -> dict:
        status = self.maybe(
            self.one("IN_PROGRESS", "IN_PROGRESS", "RUNNING", "running")
        )
        name = self.maybe(self.choice(TEXTS))
        return {
            "id": n,
            "name": name,
            "status": status,
            "is_run": self.one(True, False, None),
        }

    def call(self, n: int) -> dict:
        job_id = self.one(2, self.randrange(44), self.randrange(44))
        edge_case_ref = self.one(
            f" 00{job_id} ",
            f"\t{job_id}",
            f"{job_id}\n",
            f"+{job_id}",
            "2.0",
            "๒",
            "",
            "9" * 19,
        )
        return rows.call(
            n,
            self.one("create", "get", "start", "start"),
            self.one("service", "route"),
            job_ref=self.maybe(self.one(str(job_id), str(job_id), edge_case_ref)),
            name=self.maybe(self.choice(TEXTS)),
        )
