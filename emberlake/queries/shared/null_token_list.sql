-- Whole-cell spellings of "no value".
'NA', 'N/A', 'null', 'NULL', 'nan', 'NaN', 'n/a', 'None', '<NA>', '#NA', '#N/A', '#N/A N/A',
'-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
