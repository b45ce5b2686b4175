SELECT line_no, longitude, latitude FROM (${cleaned_extract})
