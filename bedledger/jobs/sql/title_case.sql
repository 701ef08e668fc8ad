-- The title-cased category of every residence.
SELECT residence_name, title AS residence_category FROM ${shared/titled_residences}
