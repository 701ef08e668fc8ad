-- Residences without the marker in their name.
SELECT * FROM residences WHERE NOT contains(residence_name, 'Dropped')
