SELECT line_no, address, intersection_directions FROM (${cleaned_extract})
