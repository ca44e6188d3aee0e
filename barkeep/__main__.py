from barkeep.cli import main

main()
