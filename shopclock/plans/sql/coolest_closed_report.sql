SELECT * FROM sunday_winners
