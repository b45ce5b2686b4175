SELECT line_no, address, block, street FROM (${cleaned_extract})
