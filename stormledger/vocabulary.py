"""Storm domain constants, spelled as they appear in the source files."""

# The 50 US states, in alphabetical order.
US_STATES = (
    "ALABAMA",
    "ALASKA",
    "ARIZONA",
    "ARKANSAS",
    "CALIFORNIA",
    "COLORADO",
    "CONNECTICUT",
    "DELAWARE",
    "FLORIDA",
    "GEORGIA",
    "HAWAII",
    "IDAHO",
    "ILLINOIS",
    "INDIANA",
    "IOWA",
    "KANSAS",
    "KENTUCKY",
    "LOUISIANA",
    "MAINE",
    "MARYLAND",
    "MASSACHUSETTS",
    "MICHIGAN",
    "MINNESOTA",
    "MISSISSIPPI",
    "MISSOURI",
    "MONTANA",
    "NEBRASKA",
    "NEVADA",
    "NEW HAMPSHIRE",
    "NEW JERSEY",
    "NEW MEXICO",
    "NEW YORK",
    "NORTH CAROLINA",
    "NORTH DAKOTA",
    "OHIO",
    "OKLAHOMA",
    "OREGON",
    "PENNSYLVANIA",
    "RHODE ISLAND",
    "SOUTH CAROLINA",
    "SOUTH DAKOTA",
    "TENNESSEE",
    "TEXAS",
    "UTAH",
    "VERMONT",
    "VIRGINIA",
    "WASHINGTON",
    "WEST VIRGINIA",
    "WISCONSIN",
    "WYOMING",
)

# Bodies of water that appear in the state column.
MARINE_ZONES = (
    "GULF OF MEXICO",
    "LAKE ERIE",
    "ATLANTIC NORTH",
    "ATLANTIC SOUTH",
    "E PACIFIC",
    "GUAM WATERS",
    "GULF OF ALASKA",
    "LAKE MICHIGAN",
    "LAKE ONTARIO",
    "LAKE HURON",
    "LAKE ST CLAIR",
    "LAKE SUPERIOR",
    "ST LAWRENCE R",
)

TORNADO = "Tornado"
HAIL = "Hail"

# Event types classified as floods.
FLOOD_TYPES = (
    "Flood",
    "Flash Flood",
    "Coastal Flood",
    "Lakeshore Flood",
    "Storm Surge/Tide",
)

# Wind speed codes: estimated gust, measured gust, measured sustained, estimated sustained.
WIND_MAGNITUDE_TYPES = ("EG", "MG", "MS", "ES")

# ID prefix that identifies placeholder events.
TEST_EVENT_PREFIX = "999"

# Default category for event types missing from the lookup table.
OTHER_CATEGORY = "Other"

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
