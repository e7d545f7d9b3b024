"""A hand-written test dataset covering all 24 exports, small enough to calculate expected results manually.

All people, companies, addresses and defects are synthetic. Project J1 has every risk condition, J2 is
healthy but under-billed and buys from a chronically late supplier, and J3 is completed.
"""

from __future__ import annotations

from plumbline.sources.layouts import LAYOUTS
from tests.support.deliveries import Rows

SLATE = "Slate Supply Co."
TARDY = "Tardy & Sons LLC"

_TARDY_LINES = "\n".join(
    f"L{n}|N1|M2|J2|03-300|{TARDY}|Rebar|1|ea|100|100|2026-07-01|2026-07-10||2026-07-{10 if n < 14 else 31}|Received|N"
    for n in range(10, 20)
)
_SLATE_LINES = "\n".join(
    f"L{n}|N2|M1|J1|05-100|{SLATE}|Beam|10|ea|100|1000|2026-02-01|2026-03-01||2026-03-16|Received|N"
    for n in range(20, 24)
)

# One row per line, in the export's column order; an empty field is null.
_CLEAN_EXPORTS = {
    "employees": """
        E1|Ada Marsh|Project Manager|Building|0|2020-01-06|80.00|ada@example.invalid
        E2|Bo Šimek|Project Manager|Manufacturing|0|1/6/2021|$75|bo@example.invalid
        E3|Cy Lund|Business Unit Lead|Building|0|2015-03-02|95|cy@example.invalid
        E4|Di Okoro|Rigger|Building|1|2024-05-06|30|di@example.invalid
        E5|Ed Vance|Welder|Manufacturing|1.0||32|""",
    "accounts": "K1|Harbour Trust|Public|North|2020-01-01\nK2|Mill Works|Industry|South|2021-01-01",
    "cost_codes": "03-300|Concrete|Subcontract|03\n05-100|Steel|Material|05",
    "vendors": f"V1|{SLATE}|Subcontractor|Steel|30\nV2|{TARDY}|Supplier|Rebar|45",
    "projects": """
        J1|Quay Hall|Building|K1|E1|2026-01-01|2026-12-31|$1,000,000.00|Active|D1
        J2|Press Line|Manufacturing|K2|E2|7/1/2026|2026-10-31|200000|Active|D2
        J3|Depot|Building|K1|E1|2025-01-01|2025-03-31|100000|Completed|""",
    "opportunities": """
        D1|K1|Quay Hall|Building|Won|1000000|1|2025-06-01|2025-12-01|2025-12-01|Flo|Referral
        D2|K2|Press Line|Manufacturing|WON|200000|1.00|2026-01-01|2026-06-01|2026-06-01|Flo|Referral
        D3|K1|Pier|Building|won - verbal|300000|1|2026-02-01|2026-09-01|2026-09-01|Gus|Tender
        D4|K1|Lock|Building|Neg.|400000|0.75|2026-03-01|2029-01-01||Gus|Tender
        D5|K2|Kiln|Building|lost|700000|0|2026-03-01|2026-08-01|2026-08-01|Gus|Tender""",
    "bids": """
        B1|D4|2026-05-01|450000|400000|3|Pending||0.1111
        B2|D4|2026-06-01|400000|360000|3|Pending||
        B3|D4||990000|1|3|Pending||""",
    "budget_lines": """
        G1|J1|03-300|500000|40000|540000|300000|2026-09-25
        G2|J1|05100|300000||300000|200000|2026-09-25
        G3|J2|03-300|150000|0|150000|100000|2026-09-25
        G4|J3|03-300|90000|0|90000|0|2025-03-31""",
    "actual_costs": """
        C1|J1|03.300|2026-01-31|$300,000.00|SLATE SUPPLY COMPANY|AP|Footings
        C2|J1|05-100|9/30/2026|210000||Payroll|Erection
        C3|J1|05-100|2026-09-30|-10000|slate supply|AP|CREDIT MEMO 7
        C4|J2|03-300|2026-08-31|50000|Tardy and Sons|AP|Slab
        C5|J3|03-300|2025-03-31|95000||Payroll|All work""",
    "change_orders": """
        X1|J1|1|More piles|Ground|2026-02-01|2026-02-11|APPROVED|50000|40000
        X2|J1|2|A canopy|Owner|2026-09-01||pending|105000|90000
        X3|J2|1|Paint|Owner|2026-08-01|2026-08-04|Rejected|5000|4000""",
    "billings": """
        P1|J1|1|2026-04-30|A-1|600000|60000|Submitted|2026-05-02|2026-06-01|
        P2|J2|1|8/31/2026|A-1|50000|5000|Paid|2026-09-01|2026-10-01|2026-09-20
        P3|J3|1|2025-03-31|A-1|100000|0|Paid|2025-04-01|2025-05-01|2025-05-01""",
    "purchase_orders": f"""
        {_TARDY_LINES}
        {_SLATE_LINES}
        L30|N3|M1|J1|05-100|{SLATE}|Lift|1|ea|7000|7000|2026-05-01|2026-09-29|||Ordered|Y
        L31|N3|M1|J1|05-100|{SLATE}|Bolts|1|ea|500|500|2026-05-01|2026-09-01|||Shipped|N
        L32|N3|M1|J1|05-100|{SLATE}|Truss|1|ea|9000|9000|2026-05-01|2026-10-30|||Ordered|Y
        L33|N3|M1|J1|05-100|{SLATE}|Door|1|ea|800|800|2026-05-01|2026-10-31|||Ordered|Y""",
    "po_receipts": """
        R1|L20|2026-03-16|10|1000|Sound
        R2|L21|2026-03-16|10|1000|Sound
        R3|L22|2026-08-30|10|1000|Sound
        R4|L23|2026-08-31|10|1000|Sound""",
    "ap_invoices": f"""
        I1|F1|L20|J1|05-100|{SLATE}|2026-03-20|2026-04-19|1050|2026-04-19|Paid
        I2|F2|L21|J1|05-100|{SLATE}|2026-08-01|2026-08-31|1050.01||On Hold
        I3|F3|L30|J1|05-100|{SLATE}|2026-09-01|2026-10-16|7000||Open""",
    "safety_incidents": """
        S1|J1|2026-03-01|Recordable|Fall|E4|y|0|3|Slipped
        S2|J1|2026-03-01|Near Miss|Fall||N|0|1|Loose board
        S3|J1|2026-04-01|Near Miss|Fall||N|0|1|Loose board
        S4|J1|2026-05-01|First Aid|Cut|E4|N|0|1|Sheet edge
        S5|J1|2026-05-29|Near Miss|Load||N|0|1|Swinging load
        S6|J1|2026-05-30|Near Miss|Load||N|0|1|Swinging load""",
    "timecards": """
        T1|E4|J1|2026-03-07|40|10
        T2|E4|J1|3/7/2026|10|0
        T3|E5|J1|2026-03-07|40|0
        T4|E5|J2|2026-08-01|80.04|0
        T5|E4|J3|2025-02-01|20|0""",
    "commitments": f"""
        M1|J1|05-100|{SLATE}|Subcontract|300000|15000.01|Open|2026-01-10
        M2|J2|03-300|{TARDY}|Purchase Order|157500|0|Open|2026-07-01""",
    "subcontract_pay_apps": f"""
        A1|M1|J1|05-100|{SLATE}|2026-02-28|1000|100|2026-03-05|2026-04-04|900|2026-04-04|Paid|100|2026-06-01
        A2|M1|J1|05-100|Slate Supply|2026-07-31|2000|200|2026-08-05|2026-09-04|0||Disputed|0|""",
    "equipment": "Q1|Crane|Lifting|Rented|900|slate supply\nQ2|Digger|Earth|Owned|500|",
    "equipment_usage": """
        U1|Q1|J1|2026-03-31|11|4|9900
        U2|Q1|J2|2026-08-31|22|0|19800
        U3|Q2|J1|2026-03-31|0|22|0""",
    "inventory_items": f"""
        W1|Mesh|sheet|90|100|200|5|4|30|{TARDY}|2026-09-01|2026-09-30
        W2|Wire|roll|100|100|50|2|0|30||2026-09-01|2026-09-30
        W3|Ties|box|125|100|50|1|5|25||2026-09-01|2026-09-30""",
    "rfis": """
        F1|J1|1|Pile depth|Civil|2026-08-01|2026-08-15||Open|Y|5|Owner
        F2|J1|2|Door swing|Design|2026-09-01|2026-09-15||Open|N||Architect
        F3|J1|3|Paint|Design|2026-09-15|2026-09-29||Open|N|2|Architect
        F4|J1|4|Glass|Design|2026-09-16|2026-09-30||Open|N|0|Architect
        F5|J2|1|Drain|Civil|2026-07-01|2026-07-15|2026-07-08|Closed|N|0|""",
    "submittals": """
        H1|J1|05 12 00|Shop drawings|2026-09-29|2026-09-01||Pending|1
        H2|J1|03 30 00|Mix design|2026-02-01|2026-01-05|2026-01-15|Approved|2""",
    "schedule_milestones": """
        Y1|J1|Footings|2026-02-01|2026-03-23|2026-03-23|Complete
        Y2|J1|Roof on|2026-10-01|2026-10-11||At Risk
        Y3|J1|Handover|2026-12-31|2027-01-31||Late
        Y4|J2|Handover|2026-10-31|2026-11-30||At Risk""",
}

# Each defective row copies the first clean row of its export, assigns a new ID and applies these overrides.
DEFECTS = [
    ("opportunities", "orphan_account_fk", {"account_id": "K9"}),
    ("opportunities", "invalid_stage", {"stage": "Closed Won", "amount": "lots"}),
    ("opportunities", "unparseable_value", {"probability": "40%"}),
    ("bids", "orphan_opportunity_fk", {"opportunity_id": "Z0"}),
    ("bids", "unparseable_value", {"bid_amount": "TBD"}),
    ("actual_costs", "missing_cost_code", {"cost_code": " ", "project_id": "J9"}),
    ("actual_costs", "invalid_cost_code_format", {"cost_code": "0330"}),
    ("actual_costs", "unparseable_period_or_amount", {"period": "2026-02-30"}),
    ("actual_costs", "orphan_project_fk", {"project_id": "j1"}),
    ("actual_costs", "orphan_cost_code_fk", {"cost_code": "99-999"}),
    ("actual_costs", "future_period", {"period": "2026-10-31", "amount": "700"}),
    ("actual_costs", "future_period", {"period": "2026-12-31", "amount": "-5"}),
    ("actual_costs", "future_period", {"period": "2027-01-31", "amount": "9"}),
    ("actual_costs", "negative_amount_without_credit_memo", {"amount": "-1"}),
    ("change_orders", "orphan_project_fk", {"project_id": None}),
    ("change_orders", "unparseable_value", {"submitted_date": "soon"}),
    ("billings", "orphan_project_fk", {"project_id": "J9"}),
    ("billings", "unparseable_value", {"billing_id": "P0", "gross_billed": "n/a"}),
    ("billings", "negative_amount_without_credit_memo", {"gross_billed": "-600000"}),
    ("billings", "duplicate_invoice", {"gross_billed": "1"}),
    ("billings", "duplicate_invoice", {"billing_id": "P1"}),
    ("timecards", "orphan_employee_fk", {"employee_id": "E9", "project_id": "J9"}),
    ("timecards", "orphan_project_fk", {"project_id": "J9"}),
    ("timecards", "hours_out_of_range", {"regular_hours": "80.05"}),
    ("timecards", "hours_out_of_range", {"overtime_hours": None}),
    ("safety_incidents", "orphan_project_fk", {"project_id": "J9"}),
    ("safety_incidents", "orphan_employee_fk", {"employee_id": "E9"}),
    ("safety_incidents", "future_incident_date", {"incident_date": "2026-10-01"}),
    ("purchase_orders", "orphan_project_fk", {"po_line_id": "L99", "project_id": "J9"}),
    ("purchase_orders", "invalid_quantity", {"quantity": "0.004"}),
    ("purchase_orders", "unparseable_value", {"order_date": None}),
    ("purchase_orders", "received_before_order", {"received_date": "2026-06-30"}),
    (
        "purchase_orders",
        "duplicate_po_line",
        {"po_line_id": "L10", "received_date": None, "status": "Ordered"},
    ),
    ("po_receipts", "orphan_po_fk", {"po_line_id": "L99"}),
    ("po_receipts", "invalid_quantity", {"received_qty": "-1"}),
    (
        "po_receipts",
        "duplicate_receipt",
        {"receipt_id": "R1", "received_amount": "999"},
    ),
    ("ap_invoices", "orphan_po_fk", {"po_line_id": None}),
    ("ap_invoices", "unparseable_value", {"amount": "(5)"}),
    ("ap_invoices", "future_invoice_date", {"invoice_date": "10/1/2026"}),
    (
        "ap_invoices",
        "duplicate_vendor_invoice",
        {"vendor_name": "SLATE SUPPLY, INC.", "paid_date": None},
    ),
    ("subcontract_pay_apps", "orphan_project_fk", {"project_id": "J9"}),
    ("subcontract_pay_apps", "orphan_commitment_fk", {"commitment_id": "M9"}),
    ("subcontract_pay_apps", "unparseable_value", {"period_end": "Feb"}),
    ("subcontract_pay_apps", "negative_gross_billed", {"gross_billed": "-1000"}),
    ("equipment_usage", "orphan_equipment_fk", {"equipment_id": "Q9"}),
    ("equipment_usage", "orphan_project_fk", {"project_id": "J9"}),
    ("equipment_usage", "days_out_of_range", {"days_used": "32"}),
    ("inventory_items", "unparseable_value", {"on_hand_qty": "some"}),
    ("inventory_items", "negative_on_hand", {"on_hand_qty": "-1"}),
    ("rfis", "orphan_project_fk", {"project_id": "J9"}),
    ("rfis", "response_before_submission", {"response_date": "2026-07-31"}),
    ("submittals", "orphan_project_fk", {"project_id": "J9"}),
    ("schedule_milestones", "orphan_project_fk", {"project_id": "J9"}),
    ("schedule_milestones", "duplicate_milestone", {"milestone_id": "Y1"}),
]


def clean_rows(export: str) -> Rows:
    records = (
        line.strip().split("|") for line in _CLEAN_EXPORTS[export].strip().splitlines()
    )
    return [
        {
            name: value or None
            for name, value in zip(LAYOUTS[export], fields, strict=True)
        }
        for fields in records
    ]


def defective_rows() -> list[tuple[str, str, dict]]:
    """Return an (export, expected rejection reason, full raw row) tuple for each defect."""
    return [
        (
            export,
            reason,
            {
                **clean_rows(export)[0],
                next(iter(LAYOUTS[export])): f"Z{index}",
                **overrides,
            },
        )
        for index, (export, reason, overrides) in enumerate(DEFECTS)
    ]


def build_delivery() -> dict[str, Rows]:
    """Build every export, with defective rows before clean rows."""
    defects = defective_rows()
    return {
        name: [
            *(row for export, _, row in defects if export == name),
            *clean_rows(name),
        ]
        for name in LAYOUTS
    }
