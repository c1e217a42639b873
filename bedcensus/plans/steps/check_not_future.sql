FROM $offered_bed_rows WHERE collection_week > DATE '2023-01-09'
