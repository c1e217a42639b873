FROM $offered_bed_rows WHERE least(*COLUMNS('_7_day_avg')) < 0
