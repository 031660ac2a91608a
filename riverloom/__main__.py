from riverloom.cli import main

main()
