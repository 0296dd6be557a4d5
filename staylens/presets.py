"""Hotel vocabularies, rule tables and weights used by the jobs.

Everything here is data: label lists, alias tables, band edges and keyword
lists.  Operators take these as default arguments so another property set can
pass its own.
"""

from __future__ import annotations

# Label lists of the seven coded columns; a label's code is its position.
LABEL_CODES: dict[str, list[str]] = {
    "hotel": ["airport hotel", "city hotel"],
    "meal": ["BB (Bed & Breakfast)", "FB (Full Board)", "HB (Half Board)",
             "SC (Self Catering)", "missing", "undefined"],
    "market_segment": ["aviation", "complementary", "corporate", "direct", "groups",
                       "missing", "offline-ta/to", "online-ta", "undefined"],
    "distribution_channel": ["corporate", "direct", "gds", "missing", "ta/to", "undefined"],
    "deposit_type": ["no-deposit", "non-refund", "refundable"],
    "customer_type": ["contract", "group", "missing", "transient", "transient-party"],
    "reservation_status": ["canceled", "check-out", "no-show"],
}

CODED_COLUMNS = list(LABEL_CODES)

# Whole-value aliases, looked up after trimming and lowercasing.
ALIASES: dict[str, dict[str, str]] = {
    "meal": {
        "na": "SC (Self Catering)", "n/a": "SC (Self Catering)",
        "bb": "BB (Bed & Breakfast)", "hb": "HB (Half Board)",
        "fb": "FB (Full Board)", "sc": "SC (Self Catering)",
    },
    "market_segment": {
        "offline  ta/to": "offline-ta/to", "offline  ta/t0": "offline-ta/to",
        "offline ta/to": "offline-ta/to", "offline ta/t0": "offline-ta/to",
        "onlin ta": "online-ta", "online  ta": "online-ta", "online ta": "online-ta",
    },
    "distribution_channel": {},
    "deposit_type": {
        "no depost": "no-deposit", "no  deposit": "no-deposit", "no deposit": "no-deposit",
        "non refund": "non-refund", "non  refund": "non-refund",
    },
    "customer_type": {"transiant": "transient"},
    # Country names (and one code variant) to the codes the region table uses.
    "country": {
        "singapore": "sgp", "australia": "aus", "indonesia": "idn", "taiwan": "twn",
        "china": "chn", "united kingdom": "uk", "south korea": "kor",
        "philippines": "phl", "hong kong": "hk", "new zealand": "nzl",
        "thailand": "tha", "myanmar": "mmr", "united states": "usa",
        "vietnam": "vnm", "japan": "jpn", "malaysia": "mys", "india": "ind",
        "hkg": "hk",
    },
    "is_canceled": {"no": "0", "false": "0", "0": "0", "0.0": "0",
                    "yes": "1", "true": "1", "1": "1", "1.0": "1"},
}

# Per-column values that mean "no value" (after trimming and lowercasing).
NULL_TOKENS: dict[str, list[str]] = {
    "meal": ["unknown", "null", "-", ""],
    "market_segment": ["unknown", "nan", "null", "na", "-", ""],
    "distribution_channel": ["unknown", "null", "-", ""],
    "deposit_type": ["unknown", "null", "-", ""],
    "customer_type": ["unknown", "null", "na", "n/a", "-", ""],
    "country": ["unknown", "-", ""],
}

# Month names; the three-letter form of each is its first three letters.
MONTHS = ["january", "february", "march", "april", "may", "june", "july",
          "august", "september", "october", "november", "december"]
PEAK_MONTHS = ["june", "july", "august", "december"]

# Country code -> region, first listed region wins.
COUNTRY_REGIONS: list[tuple[str, list[str]]] = [
    ("local", ["sgp"]),
    ("southeast_asia", ["idn", "ind", "phl", "mys", "tha", "mmr", "vnm"]),
    ("north_asia", ["chn", "hkg", "twn", "jpn", "hk", "kor"]),
    ("oceania", ["aus", "nzl"]),
    ("America", ["usa"]),
    ("Europe", ["gbr", "uk"]),
]
COUNTRY_OTHERS = "others"

# Bands: (inclusive upper edge, label); the final label catches the rest.
ADR_BANDS = ([(100, "Low value (≤100)"), (500, "Mid value (100–500)"),
              (1000, "High value (500–1k)")], "Premium (1K+)")
PREVIOUS_CANCELLATION_BANDS = ([(3, "Low cancellation (≤3)"), (7, "Medium cancellation (4–7)"),
                                (10, "High cancellation (7–10)")], "Very high cancellation (10+)")
WAITING_LIST_BANDS = ([(7, "Short (0-7 days)"), (14, "Mid (8–14 days)"),
                       (30, "Long (15–30 days)")], "Extreme Long (30+ days)")
TOTAL_NIGHTS_BANDS = ([(2, "Staycation stay (0-2 days)"), (4, "Mid stay (2–4 days)"),
                       (7, "Mid stay (4–7 days)"), (14, "Long stay (7–14 days)"),
                       (30, "Long stay (15–30 days)")], "Extreme Long stay (30+ days)")
UNKNOWN = "Unknown"

CLIENT_SEGMENTS = {"bad": "Client - bad review", "neutral": "Client - neutral review",
                   "good": "Client - good review", "unknown": "Client - unknown"}

# Issue categories and their keywords (substrings of the cleaned comment), in tag order.
ISSUE_KEYWORDS: list[tuple[str, list[str]]] = [
    ("Room Cleanliness Issue", ["dirty", "unclean", "not clean", "cleanliness", "dust", "stain",
                                "smell", "odor", "odour", "mold", "mould", "hair", "bed sheet",
                                "bedsheet", "towel"]),
    ("Room Condition / Maintenance Issue", ["broken", "damaged", "not working", "does not work",
                                            "did not work", "air conditioning", "aircon", "a c",
                                            "ac not", "shower", "water pressure", "hot water",
                                            "toilet", "bathroom", "leak", "maintenance",
                                            "light not", "tv not", "television not",
                                            "fridge not", "refrigerator not", "door lock",
                                            "lock not", "lift not", "elevator not"]),
    ("Staff / Service Issue", ["staff", "reception", "service", "rude", "unfriendly",
                               "unprofessional", "attitude", "helpful", "waiter", "manager",
                               "front desk"]),
    ("Check-in / Check-out Issue", ["check in", "checkin", "check out", "checkout",
                                    "waiting to check", "long wait", "waited", "queue",
                                    "early check", "late check"]),
    ("Booking / Reservation Issue", ["booking", "booked", "reservation", "reserved", "wrong room",
                                     "room not available", "confirmation", "cancelled",
                                     "canceled"]),
    ("Location Issue", ["location", "far from", "too far", "near", "transport", "train station",
                        "subway", "mrt", "bus", "airport"]),
    ("Facilities / Amenities Issue", ["facility", "facilities", "amenities", "amenity", "pool",
                                      "gym", "fitness", "spa", "sauna", "parking", "wifi",
                                      "internet", "elevator", "lift"]),
    ("Food / Breakfast Issue", ["breakfast", "food", "restaurant", "meal", "dinner", "lunch",
                                "buffet", "coffee"]),
    ("Noise / Disturbance Issue", ["noise", "noisy", "loud", "disturbance", "disturbed", "music",
                                   "party", "construction", "thin walls", "neighbour",
                                   "neighbor"]),
    ("Bed / Comfort Issue", ["bed", "mattress", "pillow", "sleep", "room too small",
                             "small room", "cramped", "comfort"]),
    ("Value for Money Issue", ["expensive", "price", "value", "not worth", "worth the money",
                               "cost", "cheap"]),
]
NO_ISSUE = "Other / Acceptable Stay"

# Rating 0-6 -> level name, headline, service-level weight and base customer risk.
RATING_LEVELS = ["Severe dissatisfaction", "Poor", "Needs Improvement", "Average",
                 "Positive", "Very Good", "Excellent"]
RATING_HEADLINES = ["Severe dissatisfaction.", "Poor service experience.",
                    "Service quality issue.", "Average service.", "Positive service.",
                    "Very good service.", "Excellent service."]
SLA_WEIGHTS = [1.0, 0.9, 0.75, 0.6, 0.4, 0.2, 0.0]
BASE_RISK = [100.0, 90.0, 75.0, 60.0, 40.0, 20.0, 0.0]
RATING_CLASSES = list(range(7))

SERVICE_BANDS = {"Bad": [0, 1, 2], "Neutral": [3], "Good": [4, 5, 6]}

# The twelve context fields, in retrieval priority order.
CONTEXT_FIELDS = ["hotel", "meal", "market_segment", "distribution_channel", "deposit_type",
                  "customer_type", "season_group", "country_group", "adr_group",
                  "previous_cancellations_group", "days_in_waiting_list_group", "guest_group"]

# Dimensions of the cancellation profiles.
PROFILE_DIMENSIONS = ["hotel", "meal", "market_segment", "distribution_channel", "deposit_type",
                      "customer_type", "arrival_date_year"]

NUMERIC_COLUMNS = ["arrival_date_year", "arrival_date_week_number", "arrival_date_day_of_month",
                   "is_repeated_guest", "lead_time", "stays_in_weekend_nights",
                   "stays_in_week_nights", "adults", "children", "babies",
                   "previous_cancellations", "previous_bookings_not_canceled", "booking_changes",
                   "days_in_waiting_list", "adr", "required_car_parking_spaces",
                   "total_of_special_requests"]

# Text null tokens of comments and request fields.
TEXT_NULL_TOKENS = ["nan", "none", "null", ""]

# Columns filled with the text 'nan' when truly null.
CONSTANT_FILL_COLUMNS = ["country", "agent", "company", "promo_code", "comment"]

BOOKING_COLUMNS = ["booking_id", "client_email", "hotel", "meal", "market_segment",
                   "distribution_channel", "deposit_type", "customer_type",
                   "reservation_status", "country", "agent", "company", "promo_code",
                   "arrival_date_year", "arrival_date_month", "arrival_date_week_number",
                   "arrival_date_day_of_month", "is_canceled", "is_repeated_guest", "lead_time",
                   "stays_in_weekend_nights", "stays_in_week_nights", "adults", "children",
                   "babies", "previous_cancellations", "previous_bookings_not_canceled",
                   "booking_changes", "days_in_waiting_list", "adr",
                   "required_car_parking_spaces", "total_of_special_requests"]
REVIEW_COLUMNS = ["review_id", "client_email", "rating", "comments"]
MERGED_COLUMNS = BOOKING_COLUMNS + ["review_id", "rating", "comment", "source_db"]
# Columns whose first-seen value identifies a repeated booking profile.
REPEAT_KEY = BOOKING_COLUMNS[1:15]

JOIN_KEY = "client_email"
MAX_CLUSTERS = 10
