from lakewright.plans.documents import address_lines


def test_address_blocks_hide_unresolved_states_and_blanks(spark):
    addresses = spark.createDataFrame(
        [(1, "1 Mill Rd ", " ", " Ely", 4, "AB1"), (2, "2 Mill Rd", "Flat 3", "Ely", 999, None),
         (3, "3 Mill Rd", None, "", None, " ")],
        "addressid long, addressline1 string, addressline2 string, city string, stateprovinceid long, postalcode string")
    states = spark.createDataFrame([(4, "Fenland")], "stateprovinceid long, name string")
    got = {r.addressid: r.lines for r in address_lines(addresses, states).collect()}
    assert got == {1: ["1 Mill Rd", "Ely, Fenland AB1"], 2: ["2 Mill Rd", "Flat 3", "Ely"], 3: ["3 Mill Rd"]}
