-- Which of the five booking labels each version has.
SELECT id, 'S21' IN booking_labels AS s21, 'Scholar' IN booking_labels AS scholar,
    'Working Professional' IN booking_labels AS working_professional,
    'Hydra' IN booking_labels AS hydra, 'Coaching' IN booking_labels AS coaching
FROM ${shared/read_rules}
