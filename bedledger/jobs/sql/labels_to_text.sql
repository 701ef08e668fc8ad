-- The joined booking labels of every version.
SELECT id, booking_type FROM ${shared/read_rules}
