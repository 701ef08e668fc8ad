-- Residences whose estate name does not end in the marker.
SELECT * FROM residences WHERE NOT ends_with(core_residence_name, 'Dropped')
