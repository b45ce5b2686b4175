SELECT line_no, number_units_responding, COLUMNS('_(injuries|fatalities)$') FROM (${cleaned_extract})
