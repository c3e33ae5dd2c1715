"""SQL expressions for the county and tract codes in a block's ``geoid``. Codes are strings to keep leading zeros."""

COUNTY_FIPS_SQL = "left(geoid, 5)"
TRACT_GEOID_SQL = "left(geoid, 11)"
