-- The demographics as their CSV file gives them.
SELECT nullif(COLUMNS(*), '')
FROM demographics_raw AS header(
    "City", "State", "State Code", "Median Age", "Male Population", "Female Population",
    "Foreign-born", "Number of Veterans", "Average Household Size", "Race", "Count"
)
