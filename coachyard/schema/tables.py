"""Schemas for the station's 22 tables, its audit table and its three feeds.

Names, sizes, defaults, constraints and starting IDs make up the station's data model. Loading,
validation and editing are all driven by these definitions, so a new rule needs no code elsewhere.
"""

from coachyard.schema.column_types import Amount, Identifier, Text, Timestamp, Integer
from coachyard.schema.model import TODAY, CheckConstraint, Field, Table

ID = Identifier()
TIMESTAMP = Timestamp()

COMPANIES = Table(
    "companies",
    Field("company_id", ID, key=True),
    Field("company_name", Text(100)),
    Field("contact_no", Text(20)),
    Field("company_address", Text(255)),
    Field("company_revenue", Amount(12), non_negative=True, default="0.00"),
)
BUSES = Table(
    "buses",
    Field("bus_id", ID, key=True),
    Field("bus_capacity", Integer(3), non_negative=True),
    Field("bus_plate", Text(20)),
    Field("bus_type", Text(50)),
    Field("bus_cc", Integer(4), non_negative=True),
    Field("travelled_distance", Amount(10), non_negative=True, default="0.00"),
    Field("joined_date", TIMESTAMP),
    Field("company_id", ID, parent="companies"),
)
TRIPS = Table(
    "trips",
    Field("trip_id", ID, key=True),
    Field("trip_date_time", TIMESTAMP),
    Field("start_terminal", Text(100)),
    Field("end_terminal", Text(100)),
    Field("distance", Amount(10)),
    Field("available_seats", Integer(3), non_negative=True),
    Field("trip_status", Text(20), default="Scheduled"),
    Field("bus_id", ID, parent="buses"),
)
TICKETS = Table(
    "tickets",
    Field("ticket_id", ID, key=True),
    Field("seat_no", Text(10)),
    Field("price", Amount(7), non_negative=True),
    Field("trip_id", ID, parent="trips"),
    first_id=15761,
)
BOOKING_DETAILS = Table(
    "booking_details",
    Field("booking_id", ID, key=True, parent="bookings"),
    Field("ticket_id", ID, key=True, parent="tickets"),
    Field("passenger_name", Text(50)),
    Field("passenger_ic", Text(20)),
    Field("status", Text(20), default="Booked"),
    Field("extension_id", ID, required=False, parent="ticket_extensions"),
    Field("refund_id", ID, required=False, parent="refunds"),
)
BOOKINGS = Table(
    "bookings",
    Field("booking_id", ID, key=True),
    Field("booking_date_time", TIMESTAMP, default=TODAY),
    Field("member_id", ID, parent="members"),
    Field("payment_id", ID, parent="payments"),
)
PAYMENTS = Table(
    "payments",
    Field("payment_id", ID, key=True),
    Field("payment_date_time", TIMESTAMP),
    Field("payment_amount", Amount(10), non_negative=True),
    Field("payment_method", Text(50)),
)
TICKET_EXTENSIONS = Table(
    "ticket_extensions",
    Field("extension_id", ID, key=True),
    Field("extend_from", TIMESTAMP),
    Field("extend_to", TIMESTAMP),
    Field("apply_date", TIMESTAMP, default=TODAY),
    Field("extension_fees", Amount(5), non_negative=True, default="5.00"),
    check=CheckConstraint(("extend_from", "extend_to"), "{extend_from} <= {extend_to}"),
)
REFUNDS = Table(
    "refunds",
    Field("refund_id", ID, key=True),
    Field("refund_date_time", TIMESTAMP, default=TODAY),
    Field("refund_amount", Amount(10), non_negative=True),
    Field("refund_method", Text(50)),
    first_id=10555,
)
MEMBERS = Table(
    "members",
    Field("member_id", ID, key=True),
    Field("member_name", Text(50)),
    Field("member_dob", TIMESTAMP),
    Field("member_contact_no", Text(20)),
    Field("member_ic", Text(20)),
    Field("member_email", Text(100)),
    Field("state", Text(50)),
    Field("city", Text(50)),
    Field("registration_fees", Amount(5), default="10.00"),
    Field("joined_date", TIMESTAMP, default=TODAY),
    Field("total_spending", Amount(10), default="0.00"),
)
SERVICES = Table(
    "services",
    Field("service_id", ID, key=True),
    Field("service_name", Text(100)),
    Field("duration", Amount(18, 6)),
    Field("cost", Amount(10)),
)
SHOPS = Table(
    "shops",
    Field("shop_id", ID, key=True),
    Field("shop_name", Text(100)),
    Field("unit_no", Text(20)),
    Field("shop_contact_no", Text(20)),
    Field("shop_type", Text(50)),
)
STAFFS = Table(
    "staffs",
    Field("staff_id", ID, key=True),
    Field("staff_type", Text(50)),
    Field("staff_name", Text(100)),
    Field("staff_dob", TIMESTAMP),
    Field("manager_id", ID, parent="staffs"),
)
LEAVE_TYPES = Table(
    "leave_types",
    Field("leave_type_id", ID, key=True),
    Field("leave_type_name", Text(50)),
    Field("max_duration", Amount(18, 6)),
)
REQUESTS = Table(
    "requests",
    Field("request_id", ID, key=True),
    Field("request_status", Text(20), default="Pending"),
    Field("request_date_time", TIMESTAMP, default=TODAY),
    Field("request_type", Text(50)),
    Field("staff_id", ID, parent="staffs"),
    Field("member_id", ID, parent="members"),
)
RENTAL_COLLECTIONS = Table(
    "rental_collections",
    Field("rental_collection_id", ID, key=True),
    Field("shop_id", ID, key=True, parent="shops"),
    Field("staff_id", ID, key=True, parent="staffs"),
    Field("collection_status", Text(20)),
    Field("collection_amount", Amount(10), non_negative=True),
    Field("payment_date", TIMESTAMP, required=False, default=TODAY),
    Field("issued_date", TIMESTAMP),
)
LEAVE_APPLICATIONS = Table(
    "leave_applications",
    Field("leave_application_id", ID, key=True),
    Field("to_date", TIMESTAMP),
    Field("from_date", TIMESTAMP),
    Field("total_days", Integer(2)),
    Field("leave_application_status", Text(20), default="Pending"),
    Field("applied_date", TIMESTAMP, default=TODAY),
    Field("review_date", TIMESTAMP, required=False),
    Field("staff_id", ID, parent="staffs"),
    Field("manager_id", ID, parent="staffs"),
    Field("leave_type_id", ID, parent="leave_types"),
)
LEAVE_CREDITS = Table(
    "leave_credits",
    Field("leave_credit_year", Integer(9), key=True),
    Field("leave_type_id", ID, key=True, parent="leave_types"),
    Field("staff_id", ID, key=True, parent="staffs"),
    Field("total_credits", Integer(2), default="14"),
    Field("used_credits", Integer(2)),
    Field("remaining_credits", Integer(2)),
    check=CheckConstraint(
        ("total_credits", "used_credits", "remaining_credits"),
        "{used_credits} + {remaining_credits} = {total_credits}",
    ),
)
DRIVERS = Table(
    "drivers",
    Field("driver_id", ID, key=True),
    Field("driver_name", Text(100)),
    Field("driver_dob", TIMESTAMP),
    Field("company_id", ID, parent="companies"),
)
DRIVER_LISTS = Table(
    "driver_lists",
    Field("trip_id", ID, key=True, parent="trips"),
    Field("driver_id", ID, key=True, parent="drivers"),
    Field("start_time", TIMESTAMP),
    Field("end_time", TIMESTAMP),
    check=CheckConstraint(
        ("start_time", "end_time"), "{end_time} - {start_time} <= INTERVAL 12 HOURS"
    ),
)
SERVICE_DETAILS = Table(
    "service_details",
    Field("service_detail_id", ID, key=True),
    Field("service_date", TIMESTAMP),
    Field("bus_id", ID, parent="buses"),
    Field("service_id", ID, parent="services"),
)
STAFF_ALLOCATION = Table(
    "staff_allocation",
    Field("service_detail_id", ID, key=True, parent="service_details"),
    Field("staff_id", ID, key=True, parent="staffs"),
    Field("start_time", TIMESTAMP),
    Field("end_time", TIMESTAMP),
)

# The audit table has no foreign keys, so its records can be retained after a trip is deleted.
TRIPS_AUDIT = Table(
    "trips_audit",
    Field("trips_audit_id", ID, key=True),
    Field("trip_id", ID),
    Field("trip_date_time", TIMESTAMP),
    Field("new_trip_date_time", TIMESTAMP, required=False),
    Field("start_terminal", Text(100)),
    Field("new_start_terminal", Text(100), required=False),
    Field("end_terminal", Text(100)),
    Field("new_end_terminal", Text(100), required=False),
    Field("distance", Amount(10)),
    Field("new_distance", Amount(10), required=False),
    Field("available_seats", Integer(3), default="0"),
    Field("new_available_seats", Integer(3), required=False),
    Field("trip_status", Text(20), default="Upcoming"),
    Field("new_trip_status", Text(20), required=False),
    Field("bus_id", ID),
    Field("new_bus_id", ID, required=False),
    Field("user_id", Text(30)),
    Field("trans_date", TIMESTAMP),
    Field("trans_time", Text(8)),
    Field("trans_action", Text(6)),
    first_id=100000,
)

# Tables included in every export. The others start empty and are populated from staged rows.
STORED_TABLES = (
    COMPANIES,
    BUSES,
    TRIPS,
    TICKETS,
    BOOKING_DETAILS,
    BOOKINGS,
    PAYMENTS,
    TICKET_EXTENSIONS,
    REFUNDS,
)
DECLARED_TABLES = (
    *STORED_TABLES,
    MEMBERS,
    SERVICES,
    SHOPS,
    STAFFS,
    LEAVE_TYPES,
    REQUESTS,
    RENTAL_COLLECTIONS,
    LEAVE_APPLICATIONS,
    LEAVE_CREDITS,
    DRIVERS,
    DRIVER_LISTS,
    SERVICE_DETAILS,
    STAFF_ALLOCATION,
)
TABLES = {table.name: table for table in (*DECLARED_TABLES, TRIPS_AUDIT)}

# A route is an ordered pair of terminals, compared by exact string match.
ROUTE = ["start_terminal", "end_terminal"]

TRIP_IMAGE_DDL = f"struct<{TRIPS.ddl(TRIPS.attributes)}>"

# Feeds have at-least-once delivery; the first column is the deduplication key.
FEED_SCHEMAS = {
    "trip_requests": (
        "request_id bigint, request_kind string, trip_id bigint, price decimal(7,2), "
        "quantity int, new_status string, user_id string, requested_at timestamp_ntz"
    ),
    "trip_changes": (
        f"change_seq bigint, trans_action string, trip_id bigint, old_row {TRIP_IMAGE_DDL}, "
        f"new_row {TRIP_IMAGE_DDL}, user_id string, changed_at timestamp_ntz"
    ),
    "staged_rows": "row_id bigint, table_name string, payload string, received_at timestamp_ntz",
}
SCHEMAS = {**{name: table.ddl() for name, table in TABLES.items()}, **FEED_SCHEMAS}
